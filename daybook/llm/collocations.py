"""Phrases whose words occur together more often than apart, per language.

Every run of words has two fingerprints, taken from prefix sums of polynomials over the
words' hashes. Two passes over the texts count them: the first single words and pairs,
the second longer runs that have only frequent pairs, which a filter of fixed size
remembers. Each count comes with one text that holds the run, the one of the smallest
number. So a frequent run is read from a single text, and as most runs agree on the
texts of small numbers, the others need not be read again. Only frequent phrases ever
become strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm import vocabulary
from daybook.llm import words as W
from daybook.llm.staging import stage

LONGEST = 4
FILTER_BITS = 26  # the filter takes 8 MB; once it fills up, more rare runs are counted in vain
HELD = 1 << 25  # bytes of counted fingerprints held by a task before it passes them on
_BYTES_A_BUCKET = 8 << 20

_STOP = np.zeros(256, dtype=bool)
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_STOP
_WORD[[0x20, 0x09]] = False

_KEYS = ("phrase-of-words1", "phrase-of-words2")  # of the words' keyed hashes
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2 ** 64."""
    if n > len(_powers[0]):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return [p[:n] for p in _powers]


class _Runs:
    """Fingerprints of the word runs of some texts."""

    def __init__(self, texts: pa.Array, first: int, stop: int, langs: np.ndarray) -> None:
        self.words = vocabulary.spans(texts, first, stop, _WORD)
        self.langs = langs[first:stop]
        numbers, distinct = self.words.encode()
        distinct = distinct.to_numpy(zero_copy_only=False)
        self.prefix = []
        for key in _KEYS:
            hashes = pd.util.hash_array(distinct, hash_key=key, categorize=False)[numbers] if len(distinct) else np.empty(0, np.uint64)
            sums = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(hashes * _power(len(hashes))[0], out=sums[1:])
            self.prefix.append(sums)
        piece = np.cumsum(_STOP[self.words.data])[self.words.start] + self.words.text
        self.joined = piece[1:] == piece[:-1]  # each word and the next one
        self.pairs: np.ndarray | None = None

    def keys(self, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Both fingerprints of the ``size`` words from each start; the second is odd for runs of no words only."""
        lang, inverse = self.langs[self.words.text[start]], _power(len(self.prefix[0]))[1][start]
        one, two = (W.mix((sums[start + size] - sums[start]) * inverse + np.uint64(size) ^ lang) for sums in self.prefix)
        return one, (two >> np.uint64(33) << np.uint64(1)).astype(np.uint32) | np.uint32(size == 0)

    def starts(self, size: int, frequent: np.ndarray | None) -> np.ndarray:
        """First words of the runs of ``size`` words, from three words on only those all of whose pairs pass the filter.

        A run of no words stands for all words of a language; every text with words has one.
        """
        if size == 0:
            return self.words.first[:-1][np.diff(self.words.first) > 0]
        if size == 1:
            return np.arange(len(self.words))
        if size == 2:
            return np.flatnonzero(self.joined)
        if self.pairs is None:
            self.pairs = np.zeros(len(self.words) + LONGEST, dtype=bool)
            pairs = self.starts(2, None)
            self.pairs[pairs] = _passes(self.keys(pairs, 2)[0], frequent)
        whole = self.pairs[: len(self.words)]
        for k in range(1, size - 1):
            whole = whole & self.pairs[k : k + len(self.words)]
        return np.flatnonzero(whole)


def _passes(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (frequent[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _languages(column: pa.Array) -> np.ndarray:
    found = column.dictionary_encode()
    hashes = pd.util.hash_array(np.array(found.dictionary.to_pylist(), object), hash_key=_KEYS[1], categorize=False)
    return hashes[found.indices.to_numpy(zero_copy_only=False)] if len(column) else np.empty(0, np.uint64)


def _merge(keys: np.ndarray, others: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each pair of fingerprints, by the first one: the sum of its counts and its smallest row."""
    order = np.argsort(keys)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    apart = others[order[1:]] != others[order[:-1]]
    if (apart & ~new[1:]).any():  # different runs share the first fingerprint
        order = np.lexsort((others, keys))
        new[1:] |= others[order[1:]] != others[order[:-1]]
    starts = np.flatnonzero(new)
    if not len(starts):
        return keys, others, counts, rows
    first = order[starts]
    return keys[first], others[first], np.add.reduceat(counts[order], starts, dtype=counts.dtype), np.minimum.reduceat(rows[order], starts)


class _Tally:
    """Counted runs, of which equal ones are merged now and then."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = self.words = 0

    def add(self, words: int, *columns: np.ndarray) -> None:
        self.parts.append(_merge(*columns))
        self.size += sum(c.nbytes for c in self.parts[-1])
        self.words += words

    def take(self, last: bool = False) -> tuple[np.ndarray, ...] | None:
        """All merged runs, if there are many or these are the last ones."""
        full = last or self.words >= 1 << 31  # counts have 32 bits
        if not self.parts or self.size < HELD and not full:
            return None
        merged = _merge(*(np.concatenate(c) for c in zip(*self.parts, strict=True)))
        self.parts, self.size = [merged], sum(c.nbytes for c in merged)
        if self.size < HELD // 2 and not full:
            return None
        self.parts, self.size, self.words = [], 0, 0
        return merged


_COLUMNS = {"keys": np.uint64, "others": np.uint32, "counts": np.uint32, "rows": np.uint32}


def _frequent(texts: DataFrame, least: int, sizes: tuple[int, ...], buckets: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``gram``, ``other``, ``n`` and ``row`` of runs of these sizes that occur at least ``least`` times.

    ``gram`` and ``other`` are independent fingerprints, ``row`` is the smallest of a text that holds the run.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            bucket = (found[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
            ends = np.append(cuts, len(bucket)).tolist()
            parts = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            return pa.RecordBatch.from_pydict({"bucket": bucket[cuts].astype(np.int64)} | {c: parts(v) for c, v in zip(_COLUMNS, found, strict=True)})

        tally = _Tally()
        for batch in batches:
            column, langs, rows = W.strings(batch.column(0)), _languages(batch.column(1)), batch.column(2).to_numpy().astype(np.uint32)
            for first, stop in W.slices(column):
                runs = _Runs(column, first, stop, langs)
                for size in sizes:
                    start = runs.starts(size, frequent)
                    text = runs.words.text[start]
                    counts = np.ones(len(start), np.uint32) if size else np.diff(runs.words.first)[text].astype(np.uint32)
                    tally.add(len(runs.words), *runs.keys(start, size), counts, rows[first:stop][text])
                if found := tally.take():
                    yield packed(found)
        if found := tally.take(last=True):
            yield packed(found)

    def choose(key: tuple, found: pa.Table) -> pa.Table:
        keys, others, counts, rows = (np.frombuffer(b"".join(found.column(c).to_pylist()), kind) for c, kind in _COLUMNS.items())
        keys, others, counts, rows = _merge(keys, others, counts.astype(np.int64), rows)
        kept = (counts >= least) | (others & np.uint32(1)).astype(bool)
        return pa.table({"gram": keys[kept].view(np.int64), "other": others[kept].astype(np.int64), "n": counts[kept], "row": rows[kept].astype(np.int64)})

    packed = texts.select("text", "lang", "row").mapInArrow(count, "bucket long, " + ", ".join(f"{c} binary" for c in _COLUMNS))
    return packed.groupBy("bucket").applyInArrow(choose, "gram long, other long, n long, row long")


def _filter(runs: DataFrame) -> np.ndarray:
    """A filter that the first fingerprints of these runs pass."""
    place = runs.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("place"))
    words = place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    found = words.toArrow()  # at most 2 ** (FILTER_BITS - 6) rows
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def _read(pairs: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of the runs that are listed with each text."""
    one = lambda keys, others: W.mix(keys + others.astype(np.uint64))
    for batch in batches:
        column, langs = W.strings(batch.column(0)), _languages(batch.column(1))
        for first, stop in W.slices(column):
            listed = batch.column(2).slice(first, stop - first).flatten()
            sought = one(listed.field(0).to_numpy().view(np.uint64), listed.field(1).to_numpy())
            order = np.argsort(sought)
            sought = sought[order]
            runs, found = _Runs(column, first, stop, langs), []
            for size in range(LONGEST + 1):
                start = runs.starts(size, pairs)
                keys = one(*runs.keys(start, size))
                at = np.minimum(np.searchsorted(sought, keys), len(sought) - 1)
                at, place = np.unique(np.where(sought[at] == keys, at, -1), return_index=True)
                found.append((order[at[at >= 0]], start[place[at >= 0]], np.full(np.count_nonzero(at >= 0), size)))
            which, start, size = (np.concatenate(c) for c in zip(*found, strict=True))
            lang = batch.column(1).take(pa.array(first + runs.words.text[start]))
            yield pa.RecordBatch.from_pydict(
                {name: listed.field(name).take(pa.array(which)) for name in ("gram", "other", "n")}
                | {"lang": lang, "size": size, "phrase": runs.words.phrases(start, size)}
            )


def frequent_phrases(documents: DataFrame, least: int = 30) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and its count ``n`` for phrases of up to four words that occur at least ``least`` times.

    A row of ``size`` 0 holds the number of all words of the language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    row = F.shiftrightunsigned(F.xxhash64("doc_id", lang, F.col("text")), 32)
    texts = documents.where("text is not null").select(F.col("text").cast("string").alias("text"), lang.alias("lang"), row.alias("row"))
    buckets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_A_BUCKET + 1
    short = stage(_frequent(texts, least, (0, 1, 2), buckets), "runs")
    pairs = _filter(short)
    found = short.unionByName(stage(_frequent(texts, least, (3, 4), buckets, pairs), "runs"))
    listed = found.groupBy("row").agg(F.collect_list(F.struct("gram", "other", "n")).alias("runs"))
    # At most 65,536 ranges of rows; texts outside of them are not moved.
    ranges = found.select(F.shiftright("row", 16).alias("range")).distinct()
    near = texts.withColumn("range", F.shiftright("row", 16)).join(F.broadcast(ranges), "range", "left_semi")
    read = near.join(listed, "row").select("text", "lang", "runs")
    read = read.mapInArrow(partial(_read, pairs), "gram long, other long, n long, lang string, size long, phrase string")
    # Repeated rows are each read.
    return read.dropDuplicates(["gram", "other"]).select("lang", "size", "phrase", "n")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def mine(documents: DataFrame, least: int = 30, absorbed: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to four words of each language.

    Words stand between spaces and tabs, A-Z lower-cased; a phrase never reaches over
    ``. , ; : ! ?`` or a line end. Of phrases with at least ``least`` occurrences ``a``,
    the score is ``floor(2000000 * a / (l + r))``, where ``l`` and ``r`` count the two
    parts at the cut that scores least. A phrase goes if a longer one that holds it
    occurs ``absorbed`` per cent as often or more. ``n`` is the number of words of the
    language.

    A null language counts as ``und``; null and empty texts have no phrases, repeated
    rows count each, other columns are ignored. An empty table gives no rows.
    """
    found = stage(frequent_phrases(documents, least), "phrases")
    phrases = found.where("size > 1").withColumnRenamed("n", "a")
    counts = found.where("size > 0").select("lang", F.col("phrase").alias("part"), "n")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _part(F.lit(1), F.col("cut"))).withColumn("right", _part(F.col("cut") + 1, F.col("size").cast("int")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(19, 0)) * cast(2000000 as decimal(7, 0)) div cast(l + r as decimal(20, 0))")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    inner = F.expr("flatten(transform(sequence(2, cast(size as int) - 1), k -> transform(sequence(1, cast(size as int) - k + 1), i -> struct(i, k))))")
    held = phrases.where("size > 2").select("lang", "phrase", "a", F.explode(inner).alias("at"))
    held = held.select("lang", _part(F.col("at.i"), F.col("at.k")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return first.join(found.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
