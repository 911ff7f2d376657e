"""Find documents with similar shingle sets through a token-group matrix.

The distinct sets of word shingles are partitioned into groups of sets that share a
token. The matrix holds for each group the union of its sets' tokens. How many tokens
of a set lie in a group's union bounds the set's overlap with every member, so only
groups that could hold a partner are opened and compared set by set.

Two steps keep this small. Every link needs a number of common tokens among the
first tokens of both sets in one order, frequent ones last, so only those enter the
matrix, and tokens of one set alone leave it. And equal sets count as one, whatever
the number of copies.

No link is lost: bounds are never estimates, and frequent tokens or large groups are
split over tasks instead of being cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W
from daybook.llm.components import connected
from daybook.llm.staging import stage

GROUP = 256  # sets in a group; a task holds two groups
BUCKET = 1_000_000  # tokens gathered in a task to find those that several sets have
FILTER = 1 << 22
SLOTS = 1 << 24
_CHUNK = 4096  # tokens compared at once


def _identity(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(W.mix(tokens + np.uint64(0x51ED2701)), out=sums[1:])
    return W.mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _needed(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of a set's smallest tokens enter the matrix, and how many of these any partner has too.

    A partner shares at least ``percent`` per cent of the set. If all but that many of
    the smallest tokens enter, and a twentieth of the set more, then the smallest
    common tokens, a twentieth of the smaller set, enter from both sides.
    """
    least = -(-percent * size // 100)
    return size - least + np.minimum(np.maximum(size // 20, 1), least), np.minimum(np.maximum(percent * size // 2000, 1), size)


def measure(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_id`` (null for an empty set), ``needed`` and ``small``,
    the number of its tokens that enter the matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts):
                tokens, bounds = W.shingle_sets(W.split(texts, first, stop, lower=True), size)
                n = np.diff(bounds)
                small, needed = _needed(n, percent)
                ids = pa.array(_identity(tokens, bounds), mask=n == 0)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column(0)[first:stop], "n_shingles": n, "set_id": ids, "needed": needed, "small": small}
                )

    return documents.mapInArrow(run, "doc_id long, n_shingles long, set_id long, needed long, small long")


def frequent_slots(documents: DataFrame, size: int) -> np.ndarray:
    """Slots of a fixed table of hashes that tokens of many sets fall in.

    Tokens there come last when a set's smallest tokens are chosen. This keeps common
    passages out of the matrix; any choice of slots gives the same links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(SLOTS, np.uint16), 0
        for batch in batches:
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts):
                tokens, _ = W.shingle_sets(W.split(texts, first, stop, lower=True), size)
                slots, times = np.unique(tokens & np.uint64(SLOTS - 1), return_counts=True)
                counts[slots] = np.minimum(counts[slots] + times.astype(np.int64), 65535)
                n += len(tokens)
        yield pa.RecordBatch.from_pydict({"slot": np.flatnonzero(counts >= 4 + 8 * n / SLOTS)})

    found = np.zeros(SLOTS, dtype=bool)
    found[documents.mapInArrow(run, "slot long").distinct().toArrow().column("slot").to_numpy()] = True  # SLOTS at most
    return np.packbits(found)


def shared_tokens(documents: DataFrame, size: int, percent: int, tokens_in_all: int) -> DataFrame:
    """``token`` and ``set_id`` for the tokens in the matrix that several sets have.

    A slice of texts sends each of its tokens once to the task that sees all of the
    token's hashes. Tokens that several sets of one slice have are known to be shared;
    these stay spread out, so that a token of very many sets is no load for one task.
    """
    buckets = tokens_in_all // BUCKET + 1
    frequent = frequent_slots(documents, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 20
        for batch in batches:
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts):
                tokens, bounds = W.shingle_sets(W.split(texts, first, stop, lower=True), size)
                ids, distinct = np.unique(_identity(tokens, bounds), return_index=True)
                slot = (tokens & np.uint64(SLOTS - 1)).astype(np.int64)
                last = frequent[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1
                tokens = tokens >> np.uint64(1) | last.astype(np.uint64) << np.uint64(63)
                tokens = tokens[np.lexsort((tokens, np.repeat(np.arange(stop - first), np.diff(bounds))))]
                small = _needed(np.diff(bounds), percent)[0][distinct]
                at = np.repeat(bounds[distinct] - np.cumsum(small) + small, small) + np.arange(small.sum())
                tokens, sets = tokens[at], np.repeat(ids, small)
                order = np.argsort(tokens, kind="stable")
                tokens, sets = tokens[order], sets[order]
                again = np.zeros(len(tokens) + 1, dtype=bool)
                again[1:-1] = tokens[1:] == tokens[:-1]
                known, once = again[1:] | again[:-1], ~again[:-1]
                part += 1
                bucket = (tokens[once] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                rows = [np.flatnonzero(once)[order], np.flatnonzero(known)]
                starts = np.concatenate([cuts, [len(order)], [len(order) + len(rows[1])]])
                rows = np.concatenate(rows)
                lists = lambda values, starts=starts: pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(values))
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": np.append(bucket[order][cuts], -part),
                        "tokens": lists(tokens[rows].view(np.int64)),
                        "sets": lists(sets[rows]),
                        "known": lists(known[rows]),
                    }
                )

    def gather(key: tuple, rows: pa.Table) -> pa.Table:
        tokens, sets, known = (rows.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("tokens", "sets", "known"))
        if key[0].as_py() >= 0:
            order = np.lexsort((sets, tokens))
            tokens, sets, known = tokens[order], sets[order], known[order]
            starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.empty(0, np.int64)
            new = np.ones(len(tokens), dtype=bool)
            new[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
            several = np.add.reduceat(new + 2 * known, starts) > 1 if len(starts) else new
            use = np.repeat(several, np.diff(np.append(starts, len(tokens)))) & new & ~known
            tokens, sets = tokens[use], sets[use]
        return pa.table({"token": tokens, "set_id": sets})

    found = documents.mapInArrow(run, "bucket long, tokens array<long>, sets array<long>, known array<boolean>")
    return found.groupBy("bucket").applyInArrow(gather, "token long, set_id long").distinct()


def _sets(documents: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """``set_id``, ``label`` and the sorted hashes of the wanted sets, from the documents they are named by.

    A filter of fixed size spares the others; what it lets through by chance goes in the join.
    """
    place = lambda a, b: a.bitwiseXOR(b).bitwiseAND(F.lit(FILTER - 1))
    hits = np.zeros(FILTER, dtype=bool)
    hits[wanted.select(place(F.col("set_id"), F.col("label")).alias("at")).distinct().toArrow().column("at").to_numpy()] = True
    hits = np.packbits(hits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.unpackbits(hits).astype(bool)
        for batch in batches:
            texts, names = W.strings(batch.column(1)), batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
            for first, stop in W.slices(texts):
                tokens, bounds = W.shingle_sets(W.split(texts, first, stop, lower=True), size)
                ids = _identity(tokens, bounds)
                rows = np.flatnonzero(chosen[(ids ^ names[first:stop]) & (FILTER - 1)])
                held = [tokens[bounds[k] : bounds[k + 1]].tobytes() for k in rows]
                yield pa.RecordBatch.from_pydict(
                    {"set_id": ids[rows], "label": names[first:stop][rows], "tokens": pa.array(held, pa.binary())}
                )

    found = documents.mapInArrow(run, "set_id long, label long, tokens binary")
    return found.join(wanted, ["set_id", "label"]).dropDuplicates(["set_id"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set of ``left`` with every one of ``right``."""
    common = np.zeros((len(left), len(right)), np.int64)
    tokens, at = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    in_left = np.bincount(at[owner < len(left)], minlength=len(tokens)) > 0
    in_right = np.bincount(at[owner >= len(left)], minlength=len(tokens)) > 0
    column = np.cumsum(in_left & in_right) - 1
    use = (in_left & in_right)[at]
    at, owner = column[at[use]], owner[use]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _CHUNK):
        a, b = np.searchsorted(at, [low, low + _CHUNK])
        matrix = np.zeros((len(left) + len(right), _CHUNK), np.float32)
        matrix[owner[a:b], at[a:b] - low] = 1
        common += np.rint(matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return common


def _compare(percent: int):
    def open_groups(key: tuple, rows: pa.Table) -> pa.Table:
        """Compare two groups, or one with itself: the links of each set, and edges that join linked sets."""
        group, label, copies = (rows.column(c).to_numpy() for c in ("own", "label", "copies"))
        tokens = [np.frombuffer(t.as_py(), np.uint64) for t in rows.column("tokens")]
        low, high = (np.flatnonzero(group == k.as_py()) for k in key)
        empty = pa.table({"label": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        if not len(low) or not len(high):
            return empty
        sizes = np.array([len(t) for t in tokens])
        inside = key[0].as_py() == key[1].as_py()
        if not inside:  # only sets that the other group's union could match
            for here, there in ((0, 1), (1, 0)):
                sides = [low, high]
                union = np.unique(np.concatenate([tokens[k] for k in sides[there]]))
                reach = np.array([np.isin(tokens[k], union, assume_unique=True).sum() for k in sides[here]])
                sides[here] = sides[here][100 * reach >= percent * sizes[sides[here]]]
                low, high = sides
                if not len(low) or not len(high):
                    return empty
        common = _overlaps([tokens[k] for k in low], [tokens[k] for k in high])
        linked = 100 * common >= percent * (sizes[low][:, None] + sizes[high][None, :] - common)
        if inside:
            np.fill_diagonal(linked, False)
        sides = [(low, linked @ copies[high])] + ([] if inside else [(high, linked.T @ copies[low])])
        labels = np.concatenate([label[k] for k, _ in sides])
        member, least = _bridges(linked, label[low], label[high])
        return pa.table(
            {
                "label": np.concatenate([labels, member]),
                "other": np.concatenate([labels, least]),
                "links": np.concatenate([*(n for _, n in sides), np.zeros(len(member), np.int64)]),
            }
        )

    return open_groups


def _bridges(linked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join everything linked here: each member with the smallest label of its component."""
    left, right = low, high
    large = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], large).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], large).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    member, least = np.concatenate([low, high]), np.concatenate([left, right])
    return member[least < member], least[least < member]


def join(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Texts are compared by their sets of ``size``-word shingles (A-Z lower-cased, words
    between ASCII white space); two link when the intersection is at least ``percent``
    per cent of the union. ``component_id`` is the smallest ``doc_id`` reachable by
    links. Null texts, and texts without words, have no shingles and link with nothing.
    Rows with a null ``doc_id`` keep a null component. Repeated rows count as copies.
    Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    light = stage(measure(documents, size, percent), "measured")
    # Each distinct set is named by the smallest id of its documents.
    sets = light.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("label"), F.count("*").alias("copies"), F.max("needed").alias("needed"), F.max("small").alias("small")
    )
    sets = stage(sets.where("label is not null"), "sets")
    in_all = sets.agg(F.coalesce(F.sum("small"), F.lit(0))).first()[0]
    postings = stage(shared_tokens(documents, size, percent, in_all), "postings")

    # A set's group: the sets with the same first token, split by hash if they are many.
    able = postings.groupBy("set_id").agg(F.min("token").alias("home"), F.count("*").alias("n")).join(sets, "set_id")
    able = stage(able.where("n >= needed").drop("n", "small"), "able")
    homes = able.groupBy("home").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    own = F.xxhash64("home", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    groups = stage(able.join(homes, "home").select("set_id", "label", "needed", "copies", own.alias("own")), "groups")

    # The matrix, and how many tokens of each set lie in each group's union.
    grouped = postings.join(groups.select("set_id", "own"), "set_id")
    matrix = grouped.select("token", F.col("own").alias("group")).distinct()
    reach = grouped.select("token", "set_id").join(matrix, "token").groupBy("set_id", "group").count()
    pairs = reach.join(groups, "set_id").where("count >= needed").select(
        "set_id", "own", F.least("own", "group").alias("low"), F.greatest("own", "group").alias("high")
    )
    # A group compared with itself needs two sets.
    pairs = stage(pairs, "pairs")
    filled = pairs.groupBy("low", "high").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = pairs.join(filled, ["low", "high"])

    wanted = pairs.select("set_id").distinct().join(groups.select("set_id", "label", "copies"), "set_id")
    whole = stage(_sets(documents, size, stage(wanted, "wanted")), "tokens")
    edges = stage(
        pairs.join(whole, "set_id").groupBy("low", "high").applyInArrow(_compare(percent), "label long, other long, links long"),
        "links",
    )
    parts = connected(edges.select("label", "other"))
    links = edges.groupBy("label").agg(F.sum("links").alias("links"))
    named = sets.join(parts, "label", "left").join(links, "label", "left").select(
        "set_id",
        F.coalesce("component", "label").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return light.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those from which links lead to a document of smaller ``doc_id``, all columns kept.

    Rows with a null ``doc_id`` stay, and rows that repeat an id stay or go together.
    """
    found = join(documents, size, percent).where("component_id < doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    return documents.join(found, F.col("doc_id") == F.col("_copy"), "left_anti")
