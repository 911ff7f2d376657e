"""How far the sources of one language differ in the words they use.

Each source's counts form a segment tree over the language's terms. Trees share their
nodes: equal runs of counts are one node, whichever source or place they come from. Two
trees are compared by walking both at once, and a pair of nodes that comes up again only
counts again, so its terms are priced once. Terms are dealt over blocks, each with trees
of its own, so that no task holds a whole language, and put in an order that makes equal
runs frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm import vocabulary
from daybook.llm import words as W
from daybook.llm.staging import stage

COUNTS = 1 << 17  # counts of one block, about
ROWS = 1 << 20  # counted terms held by a task before it passes them on
_STATES = 1 << 21  # node pairs looked at together
UNIT = 1000  # probabilities are in steps of UNIT ** -3

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and rows with it, per language and source."""
    groups: dict[tuple[str, str], int] = {}
    parts, size = [], 0

    def merged() -> pa.Table:
        table = pa.concat_tables(parts).group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("rows", "sum")])
        return table.select(["group", "term", "n_sum", "rows_sum"]).rename_columns(["group", "term", "n", "rows"])

    def result(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lang, source = (pa.array([g[k] for g in groups], pa.string()).take(table.column("group").combine_chunks()) for k in (0, 1))
        named = pa.table({"lang": lang, "source": source, "term": table.column("term").cast(pa.string())} | {k: table.column(k) for k in ("n", "rows")})
        yield from named.combine_chunks().to_batches(max_chunksize=1 << 16)

    for batch in batches:
        column = W.strings(batch.column(0))
        own = [groups.setdefault(g, len(groups)) for g in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        own = np.array(own, np.int64)
        for first, stop in W.slices(column):
            words = vocabulary.spans(column, first, stop, _LETTER)
            numbers, distinct = words.encode()
            kinds = max(len(distinct), 1)
            found, n = np.unique(words.text * kinds + numbers, return_counts=True)
            key = own[first:stop][found // kinds] * kinds + found % kinds
            key, at, rows = np.unique(key, return_inverse=True, return_counts=True)
            n = np.bincount(at, weights=n, minlength=len(key)).astype(np.int64)
            term = vocabulary.names(distinct).take(pa.array(key % kinds))
            parts.append(pa.table({"group": key // kinds, "term": term, "n": n, "rows": rows}))
            size += len(key)
            if size >= ROWS:
                parts = [merged()]
                size = len(parts[0])
                if size >= ROWS // 2:
                    yield from result(parts[0])
                    parts, size = [], 0
    if parts:
        yield from result(merged())


@dataclass
class Trees:
    """Segment trees of several owners that share equal nodes.

    ``left`` and ``right`` give the children of each node, level by level from the
    leaves up; node 0 is an empty run on every level. ``counts`` holds the count that
    each leaf stands for, ``roots`` each owner's uppermost node.
    """

    counts: np.ndarray
    left: list[np.ndarray]
    right: list[np.ndarray]
    roots: np.ndarray

    @classmethod
    def build(cls, owner: np.ndarray, place: np.ndarray, count: np.ndarray, owners: int, places: int) -> tuple[Trees, np.ndarray]:
        """Trees of positive counts at given places; also the leaf of each count."""
        counts, leaf = np.unique(count, return_inverse=True)
        leaf = leaf + 1
        order = np.lexsort((place, owner))
        owner, place, node = owner[order], place[order], leaf[order]
        left, right = [], []
        for _ in range(max(places - 1, 0).bit_length()):
            up = place >> 1
            new = np.ones(len(up), dtype=bool)
            new[1:] = (owner[1:] != owner[:-1]) | (up[1:] != up[:-1])
            at = np.cumsum(new) - 1
            pair = np.zeros((2, int(new.sum())), np.int64)
            pair[place & 1, at] = node
            width = int(node.max(initial=0)) + 1
            distinct, node = np.unique(pair[0] * width + pair[1], return_inverse=True)
            node = node + 1
            left.append(np.concatenate([[0], distinct // width]))
            right.append(np.concatenate([[0], distinct % width]))
            owner, place = owner[new], up[new]
        roots = np.zeros(owners, np.int64)
        roots[owner] = node
        return cls(np.concatenate([[0], counts]), left, right, roots), leaf

    def meet(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the tree of ``one`` and each of ``others`` are not both empty: the pairs of leaves that meet.

        Returns index in ``others``, both leaves, and how many places hold that pair.
        """
        other = np.arange(len(others))
        a, b, times = np.full(len(others), self.roots[one]), self.roots[others], np.ones(len(others), np.int64)
        for left, right in zip(self.left[::-1], self.right[::-1], strict=True):
            other, times = np.tile(other, 2), np.tile(times, 2)
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            some = np.flatnonzero(a | b)
            width = int(max(a.max(initial=0), b.max(initial=0))) + 1
            key = (other[some] * width + a[some]) * width + b[some]
            order = np.argsort(key)
            key = key[order]
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            times = np.add.reduceat(times[some][order], starts) if len(starts) else times[:0]
            key = key[starts]
            other, a, b = key // width // width, key // width % width, key % width
        some = np.flatnonzero(a | b)
        return other[some], a[some], b[some], times[some]


def _chance(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT ** 3 * (count + 1) / total), exactly: the quotient is made in three steps that fit 64 bits."""
    quotient, rest = np.divmod(np.asarray(count, np.int64) + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * UNIT, total)
        quotient = quotient * UNIT + more
    return quotient + 1


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(most: int):
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        """Prices of all pairs of sources within one block, and its most typical terms of each source."""
        lang = key[0].as_py()
        is_term = rows.column("term").is_valid()
        totals, terms = rows.filter(pc.invert(is_term)), rows.filter(is_term)
        lists = terms.column("counts").combine_chunks()
        kept = totals.column("kept")[0].as_py()
        totals = totals.column("counts").combine_chunks().flatten()
        sources, total = totals.field(0), totals.field(1).to_numpy()
        order = np.argsort(pc.is_null(sources).to_numpy(zero_copy_only=False), kind="stable")  # the language itself comes last
        sources, total = sources.take(pa.array(order)), np.maximum(total[order] + kept, 1)
        whole = len(sources) - 1

        entries = lists.flatten()
        term = np.repeat(np.arange(len(terms)), lists.value_lengths().to_numpy().astype(np.int64))
        owner = pc.index_in(entries.field(0), value_set=sources).to_numpy(zero_copy_only=False).astype(np.int64)
        n = entries.field(1).to_numpy()
        in_all = terms.column("total").to_numpy()
        # Terms with the same counts stand side by side, rare ones together.
        sign = np.zeros(len(terms), np.uint64)
        np.add.at(sign, term, W.mix(W.mix(owner.astype(np.uint64) + np.uint64(1)) + n.astype(np.uint64)))
        place = np.empty(len(terms), np.int64)
        place[np.lexsort((sign, in_all))] = np.arange(len(terms))
        trees, leaf = Trees.build(
            np.concatenate([owner, np.full(len(terms), whole)]),
            np.concatenate([place[term], place]),
            np.concatenate([n, in_all]),
            whole + 1,
            len(terms),
        )

        one, two, value = [], [], []
        step = max(_STATES // max(len(terms), 1), 1)
        for a in range(whole):
            for begin in range(a + 1, whole, step):
                others = np.arange(begin, min(begin + step, whole))
                other, x, y, times = trees.meet(a, others)
                p, q = _chance(trees.counts[x], total[a]), _chance(trees.counts[y], total[others][other])
                none = len(terms) - np.bincount(other, weights=times, minlength=len(others)).astype(np.int64)
                p0, q0 = _chance(np.zeros(len(others)), total[a]), _chance(np.zeros(len(others)), total[others])
                for here, there, f, f0 in ((a, others, _price(p, q), _price(p0, q0)), (others, a, _price(q, p), _price(q0, p0))):
                    sums = none * f0
                    np.add.at(sums, other, times * f)
                    one.append(np.broadcast_to(here, len(others)))
                    two.append(np.broadcast_to(there, len(others)))
                    value.append(sums)
        joined = lambda arrays: np.concatenate(arrays) if arrays else np.empty(0, np.int64)
        result = [(joined(one), "pair", sources.take(pa.array(joined(two))), joined(value))]

        text = terms.column("term").combine_chunks()
        by_name = np.empty(len(terms), np.int64)
        by_name[pc.sort_indices(text).to_numpy()] = np.arange(len(terms))
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(whole + 1))
        for a in range(whole):
            own = order[ends[a] : ends[a + 1]]
            _, x, y, _ = trees.meet(a, np.array([whole]))
            p, q = _chance(trees.counts[x], total[a]), _chance(trees.counts[y], total[whole])
            width = len(trees.counts)
            met = x * width + y
            at = np.searchsorted(met, leaf[own] * width + leaf[len(owner) :][term[own]])
            f = np.where(p > q, _price(p, q), -1)[at]
            own, f = own[f >= 0], f[f >= 0]
            best = np.lexsort((by_name[term[own]], -f))[:most]
            result.append((np.full(len(best), a), "term", text.take(pa.array(term[own][best])), f[best]))
        return pa.concat_tables(
            pa.table(
                {
                    "lang": pa.array([lang] * len(owners), pa.string()),
                    "source": sources.take(pa.array(owners)).cast(pa.string()),
                    "part": pa.array([part] * len(owners), pa.string()),
                    "item": items.cast(pa.string()),
                    "value": values,
                }
            )
            for owners, part, items, values in result
        )

    return compare


def audit(documents: DataFrame, least: int = 3, most: int = 200) -> DataFrame:
    """How each source of a language differs from the others and what it says more often than the language.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z lower-cased, that at
    least ``least`` rows of the language hold. With ``count`` occurrences among ``N`` of
    all its terms, a source gives each of the ``V`` terms of its language the chance
    ``p = 1 + floor(10^9 (count + 1) / (N + V))``. The price of a term against ``q`` is
    ``floor((p - q)^2 / q)``.

    ``part`` ``pair`` has a row for every other source, ``value`` being the sum of all
    terms' prices against it. ``part`` ``term`` has the ``most`` terms of highest price
    against the whole language among those that the source uses more. ``rank`` counts
    from 1 by falling ``value``, then by ``item``.

    Null texts, languages and sources count as empty strings, and repeated rows each.
    Sources without terms are compared too. Other columns are ignored. An empty table
    gives no rows.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    # One exchange by term serves both sums.
    found = texts.mapInArrow(_count, "lang string, source string, term string, n long, rows long").repartition("lang", "term")
    found = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    terms = found.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("total"), F.sum("rows").alias("rows")
    )
    terms = stage(terms.where(F.col("rows") >= least).drop("rows"), "terms")

    sums = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sources = texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0, ["n"])
    size = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum(F.size("counts")).alias("size"), F.sum("total").alias("n"))
    langs = texts.select("lang").distinct().join(size, "lang", "left").fillna(0)
    langs = stage(langs.withColumn("blocks", F.expr(f"size div {COUNTS} + 1")), "languages")

    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    every = sources.unionByName(langs.select("lang", F.lit(None).cast("string").alias("source"), "n")).join(langs.drop("n"), "lang")
    every = every.select("lang", blocks, F.lit(None).cast("string").alias("term"), F.array(F.struct("source", "n")).alias("counts"), "n", "kept")
    dealt = terms.join(langs.select("lang", "blocks", "kept"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "counts", F.col("total").alias("n"), "kept"
    )
    rows = dealt.unionByName(every).withColumnRenamed("n", "total").groupBy("lang", "block")
    priced = stage(rows.applyInArrow(_compare(most), "lang string, source string, part string, item string, value long"), "prices")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("long").alias("rank")
    pairs = priced.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = priced.where("part = 'term'").select("*", rank).where(F.col("rank") <= most)
    return pairs.select("*", rank).unionByName(best)
