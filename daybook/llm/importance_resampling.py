"""Select documents that read like a target corpus, by importance resampling.

Two generative models of hashed words and word pairs are fitted: one of the target
texts, one of all texts. A document's weight is the ratio of its probabilities under
the two, brought to one length so that long and short documents compare. Documents are
drawn without replacement in proportion to their weights by adding Gumbel noise to the
log weights and keeping the largest, as many as weigh more than the cut that best parts
labelled good documents from bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W
from daybook.llm.staging import stage

# Few buckets on purpose: rare words share them, so a word seen once in all texts
# and never in the target does not count against its document.
BUCKETS = 1 << 12
TARGET_ROWS = 20_000
LENGTH = 500  # features of the text that a document's weight stands for
_NEUTRAL = 20  # features without a say added to each document, since chance moves short ones
GOOD = 4  # a lost good document counts as much as so many kept bad ones, by share
_PRIOR = 10.0  # weight of the raw distribution in each bucket's target count


def _features(texts: pa.Array, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, mark run and adjacent pair of these."""
    words = W.split(texts, first, stop, classes=W.WORD_OR_MARK)
    pairs, at = W.windows(words, 2)
    hashes = np.concatenate([words.hash, pairs])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([words.text, words.text[at]])


def target_sample(labels: DataFrame, rows: int = TARGET_ROWS) -> DataFrame:
    """At most ``rows`` ids of documents labelled good and not toxic, drawn by hash."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    return good.select(F.col("doc_id").cast("long")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def fit(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket.

    ``target`` lists the ids of target documents and must be small enough to
    broadcast (see :func:`target_sample`). Raw counts cover every document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, aimed = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts, chosen = W.strings(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for first, stop in W.slices(texts):
                bucket, text = _features(texts, first, stop)
                raw += np.bincount(bucket, minlength=BUCKETS)
                aimed += np.bincount(bucket[chosen[first:stop][text]], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "raw": raw, "aimed": aimed})

    flags = F.broadcast(target.select(F.col("doc_id").alias("target_id")))
    marked = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).join(
        flags, F.col("doc_id") == F.col("target_id"), "left"
    )
    rows = (
        marked.select("text", F.col("target_id").isNotNull().alias("chosen"))
        .mapInArrow(count, "bucket long, raw long, aimed long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("aimed").alias("aimed"))
        .collect()  # one row per bucket
    )
    raw, aimed = np.ones(BUCKETS), np.zeros(BUCKETS)
    for r in rows:
        raw[r["bucket"]] += r["raw"]
        aimed[r["bucket"]] += r["aimed"]
    share = raw / raw.sum()
    aimed = aimed + _PRIOR * BUCKETS * share
    return np.log(aimed / aimed.sum()) - np.log(share)


def _noise(ids: pa.Array, seed: int) -> np.ndarray:
    """Gumbel noise fixed by each id, so that a task run again draws the same."""
    numbers = ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
    uniform = (W.mix(W.mix(numbers) + np.uint64(seed)) >> np.uint64(11)).astype(float) / 2**53
    return -np.log(-np.log(np.clip(uniform, 1e-16, 1 - 1e-16)))


def _rank(keys: np.ndarray) -> np.ndarray:
    """Integers in the same order as the keys."""
    bits = (keys + 0.0).view(np.int64)
    return np.where(bits < 0, np.int64(-(2**63)) - bits, bits)


def _weigh(ids: pa.Array, texts: pa.Array, weights: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    ratio, n = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for first, stop in W.slices(texts):
        bucket, text = _features(texts, first, stop)
        ratio[first:stop] = np.bincount(text, weights=weights[bucket], minlength=stop - first)
        n[first:stop] = np.bincount(text, minlength=stop - first)
    weight = LENGTH * ratio / (n + _NEUTRAL)
    return {"n_features": n, "log_ratio": ratio, "weight": weight, "rank": _rank(weight + _noise(ids, seed))}


def score(documents: DataFrame, weights: np.ndarray, seed: int = 1) -> DataFrame:
    """``doc_id``, ``n_features``, ``log_ratio``, ``weight`` (its log at one length) and ``rank``, the order of weight plus noise."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _weigh(batch.column(0), W.strings(batch.column(1)), weights, seed)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | found)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_features long, log_ratio double, weight double, rank long"
    )


def nth_largest(scores: DataFrame, n: int) -> int | None:
    """The ``n``-th largest ``rank``; None if there are fewer. Counts by 16 bits at a time, so few rows return."""
    low, left = -(2**63), n
    for shift in (48, 32, 16, 0):
        within = scores.where((F.col("rank") >= low) & (F.col("rank") <= low + 2 ** min(shift + 16, 63) * (2 if shift == 48 else 1) - 1))
        counts = within.groupBy(F.shiftright("rank", shift).alias("part")).count().collect()
        for row in sorted(counts, key=lambda r: -r["part"]):
            if left <= row["count"]:
                low = row["part"] << shift
                break
            left -= row["count"]
        else:
            return None
    return low


def _least_weight(scores: DataFrame, labels: DataFrame) -> float:
    """The weight that best parts labelled good documents from bad ones, halfway between the nearest of them."""
    labels = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality")
    steps = F.round(F.greatest(F.least("weight", F.lit(2000.0)), F.lit(-2000.0)), 1)  # so few rows return
    rows = scores.join(labels, "doc_id").groupBy(steps.alias("weight")).agg(F.sum("quality").alias("good"), F.count("*").alias("all")).collect()
    weight, good, both = np.array(sorted(tuple(r) for r in rows), float).reshape(-1, 3).T
    if not good.sum():
        return -np.inf
    bad = both - good
    lost, kept = np.cumsum(good) - good, np.cumsum(bad[::-1])[::-1]
    best = int(np.argmin(GOOD * lost / good.sum() + kept / max(bad.sum(), 1)))
    return float(weight[max(best - 1, 0)] + weight[best]) / 2


def _cut(scores: DataFrame, labels: DataFrame) -> int:
    """The rank from which documents are drawn: as many as have at least the weight that parts good from bad."""
    wanted = scores.where(F.col("weight") >= _least_weight(scores, labels) - 0.05).count()  # weights were rounded
    rank = nth_largest(scores, wanted) if wanted else None
    return 2**63 - 1 if rank is None else rank


def resample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``log_ratio`` and ``kept``.

    As many are drawn as weigh more than the cut between labelled good and bad documents.
    Null and empty texts have ratio 0 and repeated rows equal ranks; ties at the cut are kept. Without labelled good documents every ratio is 0 and all rows
    stay. Other columns are ignored.
    """
    scores = stage(score(documents, fit(documents, target_sample(labels))), "resampling")
    return scores.select("doc_id", "n_features", "log_ratio", (F.col("rank") >= _cut(scores, labels)).alias("kept"))


def keep_drawn(documents: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of ``documents`` that are drawn, with all their columns. Texts are not shuffled."""
    weights = fit(documents, target_sample(labels))
    cut = _cut(stage(score(documents, weights, seed), "resampling"), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            rank = _weigh(column("doc_id").cast(pa.int64()), W.strings(column("text")), weights, seed)["rank"]
            yield batch.filter(pa.array(rank >= cut))

    return documents.mapInArrow(run, documents.schema)
