"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences and toxic if any of them is. Each sentence gets a
chance of its own from its hashed words, word beginnings (for inflected forms) and word
pairs; the document's is their noisy-or, one minus the chance that no sentence is toxic. Training moves the blame to
the sentences that toxic documents have and others lack, so the model also finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W

BUCKETS = 1 << 18
SAMPLE = 10_000  # labelled documents of each class that are learned from
STEPS = 4000  # of training, at least
STEMS = (4, 5, 6)  # bytes of a word's beginning
LONGEST = 50  # words; longer sentences are judged in parts
_STEP = 0.3
_SHRINK = 2e-4  # a weight must earn more than this at each step
_SLICE = 1 << 17  # bytes of text in a step

_WORD = np.zeros(256, np.uint8)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_END = np.zeros(256, dtype=bool)
_END[[*b".!?\n"]] = True


def _stems(words: W.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of word beginnings, and the words they belong to."""
    longest = max(STEMS)
    data = np.concatenate([words.data, np.zeros(longest, np.uint8)])
    packed = np.zeros(len(words.start), np.uint64)
    for k in range(longest):
        packed |= data[words.start + k].astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in STEMS:
            own = np.flatnonzero(words.end - words.start > k)
            yield W.mix(packed[own] + np.uint64(k << 56)), own


class _Bags:
    """Sentences of some texts: ``feature`` and its ``sentence``, each sentence's ``text`` and first and last byte."""

    def __init__(self, texts: pa.Array, first: int, stop: int) -> None:
        words = W.split(texts, first, stop, lower=True, classes=_WORD)
        self.texts, self.data = stop - first, W.text_bytes(texts, first, stop)[0]
        mark = np.cumsum(_END[words.data])[words.start] + words.text
        new = np.ones(len(mark), dtype=bool)
        new[1:] = mark[1:] != mark[:-1]
        starts = np.flatnonzero(new)
        within = np.arange(len(mark)) - np.repeat(starts, np.diff(np.append(starts, len(mark))))
        new |= within % LONGEST == 0
        starts = np.flatnonzero(new)
        sentence = np.cumsum(new) - 1
        pairs, at = W.windows(words, 2)
        joined = mark[at] == mark[at + 1]
        features = [(words.hash, slice(None)), (pairs[joined], at[joined]), *_stems(words)]
        self.feature = (np.concatenate([f for f, _ in features]) % np.uint64(BUCKETS)).astype(np.int32)
        self.sentence = np.concatenate([sentence[own] for _, own in features]).astype(np.int32)
        self.text = words.text[starts]
        self.begin = words.start[starts]
        self.end = words.end[np.append(starts[1:], len(mark)) - 1] if len(starts) else starts

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Log odds of each sentence; the last weight is the same for all."""
        return weights[-1] + np.bincount(self.sentence, weights[self.feature], minlength=len(self.text))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Chance of each text that one of its sentences is toxic; a text without words has none."""
        return -np.expm1(-np.bincount(self.text, np.logaddexp(0, evidence), minlength=self.texts))


def sample(labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """At most ``rows`` labelled ids of each class, drawn by hash, and the ``share`` of its class that each stands for."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = None
    for toxic in (0, 1):
        one = known.where(F.col("toxic") == toxic)
        part = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn("share", F.lit(max(one.count() / rows, 1.0)))
        drawn = part if drawn is None else drawn.unionByName(part)
    return drawn


def _learn(key: tuple, rows: pa.Table) -> pa.Table:
    """Weights from all sampled texts, by steps of one slice of texts each."""
    rows = rows.sort_by("doc_id")  # so that a task run again learns the same
    column = W.strings(rows.column("text").combine_chunks())
    toxic, share = (rows.column(c).to_numpy() for c in ("toxic", "share"))
    parts = []
    for first, stop in W.slices(column, _SLICE):
        bags = _Bags(column, first, stop)
        own, bags.feature = np.unique(bags.feature, return_inverse=True)  # a step only touches the features it sees
        parts.append((bags, np.append(own, BUCKETS), toxic[first:stop] == 1, share[first:stop]))
    weights, past = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    seen, steps = np.zeros(BUCKETS + 1), 0
    weights[-1] = -5
    for _ in range(-(-STEPS // len(parts))):
        for bags, own, is_toxic, times in parts:
            steps += 1
            now = weights[own]
            evidence = bags.evidence(now)
            chance = np.clip(bags.score(evidence), 1e-9, 1 - 1e-9)
            blame = np.where(is_toxic, -(1 - chance) / chance, 1.0) * times
            slope = blame[bags.text] / (1 + np.exp(-evidence))
            step = np.append(np.bincount(bags.feature, slope[bags.sentence], minlength=len(own) - 1), slope.sum()) / times.sum()
            past[own] += step**2
            rate = _STEP / np.sqrt(past[own])
            now -= rate * step
            now[:-1] = np.sign(now[:-1]) * np.maximum(np.abs(now[:-1]) - (rate * (steps - seen[own]))[:-1] * _SHRINK, 0)
            weights[own], seen[own] = now, steps
    return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})


def learn(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> np.ndarray:
    """Weights of all features, from the documents that ``labels`` (doc_id, toxic) marks.

    One task learns from at most ``rows`` documents of each class (see :func:`sample`).
    Without any, no document is toxic.
    """
    chosen = sample(labels, rows).withColumnRenamed("doc_id", "_labelled")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))  # 2 * rows at most
    found = texts.select("doc_id", "text", "toxic", "share").groupBy().applyInArrow(_learn, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else np.append(np.zeros(BUCKETS, np.float32), np.float32(-20))


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (the chance that it is toxic), ``predicted`` and ``offending``.

    ``predicted`` is 1 from a score of 0.5 on. ``offending`` then holds the sentences
    that bear it, in order: those with a chance of 0.5 or more of their own, or else
    the likeliest. Null texts and texts without words score 0. Repeated rows are scored
    each, an empty table gives no rows, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = W.strings(batch.column(1))
            for first, stop in W.slices(column):
                bags = _Bags(column, first, stop)
                evidence = bags.evidence(weights)
                scores = bags.score(evidence)
                most = np.full(bags.texts, -np.inf)
                np.maximum.at(most, bags.text, evidence)
                bad = np.flatnonzero((scores[bags.text] >= 0.5) & (evidence >= np.minimum(most[bags.text], 0)))
                cuts = np.searchsorted(bags.text[bad], np.arange(bags.texts + 1))
                sentences = [bags.data[bags.begin[k] : bags.end[k]].tobytes().decode("utf-8", "replace") for k in bad]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0)[first:stop],
                        "score": scores,
                        "predicted": (scores >= 0.5).astype(np.int32),
                        "offending": pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(sentences, pa.string())),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int, offending array<string>")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a fifth of all ids, fixed by a checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def detect(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and the columns of :func:`score`, learned from the labels that are not held out."""
    found = score(documents, learn(documents, labels.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "offending")
