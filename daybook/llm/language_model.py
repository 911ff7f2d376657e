"""Score texts with a hashed maximum-entropy language model.

The model predicts each word from the two before it, in factors: the word's class, its
subclass in two steps, and the word among those of its subclass. Each of the first three is
a softmax over 16 branches. Its scores are the branches' log shares of all words and the
weights of three features: the previous word, the one before it (a skip feature), and both.
The last factor is the word's share of its subclass by counts.

Frequent words get classes of about equal mass in order of their counts, all others by hash,
so every word has its class without a table of all words. Features stand at the hash of
their words in tables of fixed size. Tasks sum what their documents observe and what the
model expects for each feature, Spark adds the sums up, and the weights move by the log of
their ratio. So tables sent to tasks have a bounded size, while word counts, which grow with
the text, stay spread over the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W
from daybook.llm.staging import stage

END = np.uint64(0x1F3D5B79A2C4E687)  # stands for the end of a text among word hashes
START = np.uint64(0x6A09E667F3BCC909)  # stands before the first word
TEMPLATES = 3
LEVELS = 3  # classes, and two steps of subclasses
CODES = 16**LEVELS
ROW_BITS = 16  # rows of 16 weights for each template and level, by the hash of the feature's words
SHAPE = (TEMPLATES, LEVELS, 1 << ROW_BITS, 16)
PRIOR = np.float32(16.0)  # occurrences that a feature is taken to have had alone, its branches by the words' shares
RATE = np.float32(0.6)  # features of a word overlap, so each makes up for a part of the difference
PART = 1 << 18  # sums joined at once
_BLOCK = 1 << 13  # tokens handled at once, so that their arrays stay in the cache

# Words with more than this share of all tokens are looked up in a broadcast table of
# at most that many rows; rarer ones are joined, and none of them is a hot key.
COMMON = 1 << 20


def held_out(ids: pa.Array) -> np.ndarray:
    """Documents that are never learned from (a null id counts as empty text)."""
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2 for i in ids.to_pylist()], dtype=bool)


def _tokens(texts: pa.Array, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every token; each text ends with END."""
    words = W.split(texts, first, stop, lower=True)
    ends = np.cumsum(words.count() + 1) - 1
    hashes = np.empty(len(words.hash) + words.texts, np.uint64)
    text = np.empty(len(hashes), np.int64)
    inner = np.ones(len(hashes), dtype=bool)
    inner[ends] = False
    hashes[ends], text[ends] = END, np.arange(words.texts)
    hashes[inner], text[inner] = words.hash, words.text
    return hashes, text


def count_words(documents: DataFrame) -> DataFrame:
    """Count of every token in the training documents: ``hash``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, size = [], [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.concatenate(hashes), return_inverse=True)
            return found, np.bincount(at, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)

        for batch in batches:
            learn = ~held_out(batch.column(0))
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts):
                h, text = _tokens(texts, first, stop)
                found, n = np.unique(h[learn[first:stop][text]], return_counts=True)
                hashes.append(found)
                counts.append(n)
                size += len(found)
                if size > 4_000_000:
                    found, n = summed()
                    yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": n})
                    hashes, counts, size = [], [], 0
        if hashes:
            found, n = summed()
            yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": n})

    return documents.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """The words' classes, and the weights."""

    common: np.ndarray  # sorted hashes of common words
    common_n: np.ndarray
    common_code: np.ndarray
    first: int  # the other words' codes begin here
    tokens: int  # training tokens
    distinct: int  # distinct ones
    mass: np.ndarray  # of each code: counts plus one of its words, and its part of one unknown word
    weights: np.ndarray  # of SHAPE

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and code of each token; count -1 for those that are not common."""
        n, code = np.full(len(hashes), -1), other_codes(hashes, self.first)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
            found = self.common[at] == hashes
            n[found], code[found] = self.common_n[at[found]], self.common_code[at[found]]
        return n, code

    def shares(self, level: int) -> np.ndarray:
        """Share of each of the 16 branches below each class of a level."""
        mass = self.mass.reshape(16**level, 16, -1).sum(axis=2)
        return (mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)

    def factors(self, code: np.ndarray, context: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each level: the rows of each token's features, its branch, and the chances of all 16 branches."""
        for level in range(LEVELS):
            rows = feature_rows(code, context, level)
            scores = self.weights[0, level].take(rows[0], axis=0)
            for t in range(1, TEMPLATES):
                scores += self.weights[t, level].take(rows[t], axis=0)
            chances = np.exp(scores, out=scores)
            chances *= self.shares(level).take(code >> 4 * (LEVELS - level), axis=0)
            chances /= chances.sum(axis=1, keepdims=True)
            yield level, rows, code >> 4 * (LEVELS - 1 - level) & 15, chances

    def gain(self, code: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Log10 of each token's probability in its context over that by word counts alone."""
        alone = np.log10(self.mass / self.mass.sum())
        out = -alone[code]
        for k in range(0, len(code), _BLOCK):
            part = slice(k, k + _BLOCK)
            for _, _, branch, chances in self.factors(code[part], context[:, part]):
                out[part] += np.log10(chances[np.arange(len(branch)), branch])
        return out


def other_codes(hashes: np.ndarray, first: int) -> np.ndarray:
    """Codes from ``first`` on, by the first 12 bits of the hashes."""
    return first + ((hashes >> np.uint64(52)).astype(np.int64) * (CODES - first) >> 12)


def feature_rows(code: np.ndarray, context: np.ndarray, level: int) -> np.ndarray:
    """Row of each token's features at a level: its class so far, then bits of the context's hash."""
    bits = ROW_BITS - 4 * level
    return code >> 4 * (LEVELS - level) << bits | (context >> np.uint64(64 - bits)).view(np.int64)


def contexts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of the words before each token: the previous one, the one before it, and both."""
    before = []
    for back in (1, 2):
        w = np.full(len(hashes), START)
        w[back:] = np.where(text[back:] == text[:-back], hashes[:-back], START)
        before.append(w)
    one, two = before
    return np.stack([W.mix(one), W.mix(two + END), W.mix(W.mix(one) + two)])


def _observe(model: Model, code: np.ndarray, context: np.ndarray, sums: np.ndarray) -> None:
    """Count each feature together with the branch that was taken."""
    for level in range(LEVELS):
        rows = feature_rows(code, context, level) << 4 | code >> 4 * (LEVELS - 1 - level) & 15
        for t in range(TEMPLATES):
            np.add.at(sums[t, level].reshape(-1), rows[t], np.float32(1))


def _expect(model: Model, code: np.ndarray, context: np.ndarray, sums: np.ndarray) -> None:
    """Add the chances of all branches to each feature."""
    for k in range(0, len(code), _BLOCK):
        for level, rows, _, chances in model.factors(code[k : k + _BLOCK], context[:, k : k + _BLOCK]):
            for t in range(TEMPLATES):
                order = np.argsort(rows[t].astype(np.uint16), kind="stable")
                own = rows[t][order]
                starts = np.flatnonzero(np.diff(own, prepend=-1))
                sums[t, level][own[starts]] += np.add.reduceat(chances[order], starts, axis=0)


def _summed(documents: DataFrame, model: Model, add) -> np.ndarray:
    """What ``add`` sums for every feature and branch over the training documents."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums = shared.value, np.zeros(SHAPE, np.float32)
        for batch in batches:
            learn = ~held_out(batch.column(0))
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts):
                h, text = _tokens(texts, first, stop)
                own = learn[first:stop][text]
                add(model, model.look_up(h[own])[1], contexts(h, text)[:, own], sums)
        flat = sums.reshape(-1)
        for k in range(0, len(flat), PART):
            if flat[k : k + PART].any():
                # The first bytes of all numbers before the second ones, which compresses well.
                held = flat[k : k + PART].astype("<f4").view(np.uint8).reshape(-1, 4).T
                yield pa.RecordBatch.from_pydict({"part": [k // PART], "sums": [held.tobytes()]})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, -1).T).view("<f4").reshape(-1)
                sums[part] = sums.get(part, 0) + own.astype(np.float64)
        for part, own in sums.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "sums": [own.astype(np.float32).tobytes()]})

    out = np.zeros(int(np.prod(SHAPE)), np.float32)
    # Each task sends sums of the same size, however little it read, so there is one task a core.
    tasks = documents.coalesce(documents.sparkSession.sparkContext.defaultParallelism)
    parts = tasks.mapInArrow(run, "part long, sums binary").repartition("part").mapInArrow(join, "part long, sums binary")
    for row in parts.toLocalIterator():  # as many as SHAPE has
        out[row["part"] * PART : (row["part"] + 1) * PART] = np.frombuffer(row["sums"], np.float32)
    shared.unpersist()
    return out.reshape(SHAPE)


def train(documents: DataFrame, model: Model, steps: int = 2) -> Model:
    """Move the weights ``steps`` times by what all training documents observe and the model expects.

    The first step needs no pass for what is expected: without weights, a feature's
    branches follow their shares. It takes each feature by itself; every later step
    weighs features that occur together against each other. The prior's occurrences are
    expected too, so that the weights settle instead of following every rare feature.
    """
    observed = _summed(documents, replace(model, weights=model.weights[..., :0, :]), _observe)
    shares = np.stack([np.repeat(model.shares(k), 1 << ROW_BITS - 4 * k, axis=0) for k in range(LEVELS)])
    expected = observed.sum(axis=3, keepdims=True) * shares
    for step in range(steps):
        if step:
            expected = _summed(documents, model, _expect)
        alone = shares * np.exp(model.weights)  # what the feature by itself would predict
        alone *= PRIOR / alone.sum(axis=3, keepdims=True)
        moved = RATE * np.log((observed + PRIOR * shares) / (expected + alone))
        model = replace(model, weights=model.weights + moved)
    return model


def prepare(counts: DataFrame) -> Model:
    """An untrained model with a class for every word, from :func:`count_words`."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counts.where(F.col("n") * COMMON > tokens).toArrow()  # fewer than COMMON rows
    hashes, n = (rows[c].combine_chunks().to_numpy() for c in ("hash", "n"))
    hashes = hashes.view(np.uint64)
    frequent = np.lexsort((hashes, -n))
    hashes, n = hashes[frequent], n[frequent]
    # The first code that a word's share of all mass covers.
    ends = np.cumsum(n + 1)
    code = (ends - n - 1) * (CODES - 1) // (tokens + distinct + 1)
    first = int(ends[-1] * (CODES - 1) // (tokens + distinct + 1)) if len(n) else 0
    mass = np.bincount(code, weights=n + 1, minlength=CODES) + 1 / CODES
    others = counts.where(F.col("n") * COMMON <= tokens).groupBy(F.shiftrightunsigned("hash", 52).alias("bits"))
    rows = others.agg(F.sum(F.col("n") + 1).alias("mass")).toArrow()  # 4096 at most
    bits, own = (rows[c].combine_chunks().to_numpy() for c in ("bits", "mass"))
    np.add.at(mass, other_codes(bits.astype(np.uint64) << np.uint64(52), first), own)
    order = np.argsort(hashes)
    return Model(hashes[order], n[order], code[order], first, tokens, distinct, mass, np.zeros(SHAPE, np.float32))


def score(documents: DataFrame, steps: int = 2) -> DataFrame:
    """Log10 probability of every text under the model and under add-one word counts.

    ``documents`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. A null or empty text is its end
    token alone; repeated rows count each time and score alike; an empty table gives
    no rows. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = stage(count_words(documents), "word-counts")
    model = prepare(counts)
    if model.tokens:
        model = train(documents, model, steps)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            out = held_out(batch.column(0))
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts):
                size = stop - first
                h, text = _tokens(texts, first, stop)
                n, code = model.look_up(h)
                gain = model.gain(code, contexts(h, text))
                known, own = n > 0, np.log10(np.maximum(n, 0) + 1.0)
                rare = np.flatnonzero(~known)
                order = np.lexsort((h[rare], text[rare]))
                hashes, owner = h[rare][order], text[rare][order]
                new = np.ones(len(rare), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(rare)))
                gains = np.add.reduceat(gain[rare][order], at) if len(at) else np.empty(0)
                bounds = np.searchsorted(owner[at], np.arange(size + 1)).astype(np.int32)
                add = lambda w: np.bincount(text, weights=w, minlength=size)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": row + np.arange(size),
                        "doc_id": batch.column(0)[first:stop],
                        "held_out": out[first:stop],
                        "n_tokens": np.bincount(text, minlength=size),
                        "n_known": add(known).astype(np.int64),
                        "base": add(own),
                        "gain": add(np.where(known, gain, 0.0)),
                        "rare": pa.ListArray.from_arrays(bounds, pa.array(hashes[at].view(np.int64))),
                        "times": pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
                        "gains": pa.ListArray.from_arrays(bounds, pa.array(gains.astype(np.float32))),
                    }
                )
                row += size

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, gain double, rare array<long>, times array<int>, gains array<float>"
    scored = stage(documents.mapInArrow(run, schema), "scored")
    rare = (
        scored.select("row", F.explode(F.arrays_zip("rare", "times", "gains")).alias("x"))
        .select("row", F.col("x.rare").alias("hash"), F.col("x.times").alias("times"), F.col("x.gains").cast("double").alias("gain"))
        .join(counts.where(F.col("n") * COMMON <= model.tokens), "hash")
        .select("row", F.col("times").cast("long").alias("n_known"), (F.col("times") * F.log10(F.col("n") + 1)).alias("base"), "gain")
    )
    parts = scored.drop("rare", "times", "gains").unionByName(rare, allowMissingColumns=True)
    summed = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.sum("base").alias("base"),
        F.sum("gain").alias("gain"),
    )
    each = float(np.log10(model.tokens + model.distinct + 1))
    base = F.col("base") - F.col("n_tokens") * each
    return summed.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )
