"""Approximate nearest neighbours with balanced posting lists.

A bounded sample of the vectors gives the centroids of many small clusters, kept
balanced by a penalty on large ones. Centroids and a graph of their neighbours fit in
memory; a search walks the graph from a few entries towards a vector. Every vector is
written to the posting list of its nearest centroid, and to further lists whose
centroids are nearly as close, so that vectors at a boundary are found from either
side. A query reads the lists whose centroids are close in proportion to the nearest.

Lists that hold many vectors (copies of one vector, say) are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.staging import stage

SAMPLE = 20_000  # vectors that the centroids are fitted on
LIST = 100  # vectors to a list, until there are MOST_LISTS
MOST_LISTS = 2048
COPIES = 6  # lists a vector is written to, at most
NEAR = 1.15  # times the distance to the nearest centroid
READ = 64  # lists a query reads, at most
READ_NEAR = 1.6
SPLIT = 1000  # vectors of one list in one task
_DEGREE = 24
_ENTRIES = 24


@dataclass
class Index:
    """Centroids, the graph of their neighbours, and the number of tasks each list is split over."""

    centroids: np.ndarray
    graph: np.ndarray
    entries: np.ndarray
    splits: np.ndarray

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, and their distances, nearest first."""
        n, width = len(vectors), min(width, len(self.centroids))
        rows = np.arange(n)[:, None]
        away = lambda ids, which: np.sqrt(((self.centroids[ids] - vectors[which][:, None, :]) ** 2).sum(axis=2))
        seen = np.zeros((n, len(self.centroids)), dtype=bool)
        ids = np.repeat(self.entries[None, :], n, axis=0)
        seen[rows, ids] = True
        distance = away(ids, np.arange(n))
        opened = np.zeros(ids.shape, dtype=bool)
        active = np.arange(n)
        while len(active):
            waiting = np.where(opened[active], np.inf, distance[active])
            best = waiting.argmin(axis=1)
            going = np.isfinite(waiting[np.arange(len(active)), best])
            active, best = active[going], best[going]
            if not len(active):
                break
            opened[active, best] = True
            near = self.graph[ids[active, best]]
            far = np.where(seen[active[:, None], near], np.inf, away(near, active))
            seen[active[:, None], near] = True
            more = near.shape[1]
            if ids.shape[1] < width + more:  # room for the newly found behind the best so far
                pad = width + more - ids.shape[1]
                ids = np.pad(ids, ((0, 0), (0, pad)))
                distance = np.pad(distance, ((0, 0), (0, pad)), constant_values=np.inf)
                opened = np.pad(opened, ((0, 0), (0, pad)), constant_values=True)
            all_ids = np.concatenate([ids[active], near], axis=1)
            all_distances = np.concatenate([distance[active], far], axis=1)
            all_opened = np.concatenate([opened[active], ~np.isfinite(far)], axis=1)
            order = np.lexsort((all_ids, all_distances), axis=1)[:, :width]
            take = np.arange(len(active))[:, None]
            ids[active, :width] = all_ids[take, order]
            distance[active, :width] = all_distances[take, order]
            opened[active, :width] = all_opened[take, order]
            distance[active, width:] = np.inf
        order = np.lexsort((ids, distance), axis=1)[:, :width]
        return ids[rows, order], distance[rows, order]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)[None, :], 0)


def fit(sample: np.ndarray, total: int, seed: int = 3) -> Index:
    """An index for ``total`` vectors like those of ``sample``."""
    lists = int(np.clip(total // LIST, 1, min(MOST_LISTS, max(len(sample) // 8, 1))))
    random = np.random.default_rng(seed)
    centroids = sample[random.choice(len(sample), lists, replace=False)].astype(float)
    sizes = np.zeros(lists)
    for _ in range(12):
        away = _squares(sample, centroids)
        own = (away + np.median(away.min(axis=1)) * 0.2 * sizes * lists / len(sample)).argmin(axis=1)
        sizes = np.bincount(own, minlength=lists).astype(float)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    between = _squares(centroids, centroids)
    np.fill_diagonal(between, np.inf)
    graph = between.argsort(axis=1)[:, : min(_DEGREE, lists - 1)]
    if lists > _DEGREE:  # a few far links keep the graph in one piece
        graph = np.sort(np.concatenate([graph, random.integers(0, lists, (lists, 4))], axis=1), axis=1)
        again = np.pad(graph[:, 1:] == graph[:, :-1], ((0, 0), (1, 0)))
        graph = np.where(again, np.arange(lists)[:, None], graph)  # a link to itself leads nowhere
    elif lists == 1:
        graph = np.zeros((1, 1), np.int64)
    entries = random.choice(lists, min(_ENTRIES, lists), replace=False)
    share = np.bincount(_squares(sample, centroids).argmin(axis=1), minlength=lists) / len(sample)
    return Index(centroids, graph, entries, np.ceil(share * total / SPLIT).clip(1).astype(np.int64))


def _matrix(batch: pa.RecordBatch, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector can take part, and their vectors."""
    column = batch.column(1)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    size = size or int(np.bincount(lengths).argmax() or lengths.max(initial=0))
    rows = np.flatnonzero((lengths == size) & (size > 0) & batch.column(0).is_valid().to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), size)
    fine = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)  # a null component reads as not a number
    return rows[fine], values[fine]


_ROWS = "list long, part long, vec_id long, is_query boolean, vector array<double>"


def _rows(lists: np.ndarray, parts: np.ndarray, ids: np.ndarray, query: bool, vectors: np.ndarray) -> pa.RecordBatch:
    size = vectors.shape[1]
    values = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * size, pa.array(vectors.ravel()))
    return pa.RecordBatch.from_pydict({"list": lists, "part": parts, "vec_id": ids, "is_query": np.full(len(ids), query), "vector": values})


def _nearest_in_list(neighbours: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        """The nearest members of one part of a list for each of its queries."""
        query = rows.column("is_query").to_numpy()
        ids = rows.column("vec_id").to_numpy()
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.flatnonzero(~query)[np.argsort(ids[~query], kind="stable")]
        members, asked = vectors[order], np.flatnonzero(query)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for q in asked if len(order) else []:
            away = np.sqrt(((members - vectors[q]) ** 2).sum(axis=1))
            away[ids[order] == ids[q]] = np.inf
            best = np.argsort(away, kind="stable")[:neighbours]  # members stand by id, so ties go to the smaller
            best = best[np.isfinite(away[best])]
            found.append((np.full(len(best), ids[q]), ids[order][best], away[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def search(vectors: DataFrame, queries: str = "vec_id % 100 = 0", neighbours: int = 10) -> DataFrame:
    """The nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``queries`` is a condition that
    picks the query rows. ``score`` is the Euclidean distance in double precision, and
    ties go to the smaller id. Rows with a null id, and vectors that are null, zero, of
    another length or hold null or non-finite components, take no part. Rows that
    repeat an id count as one vector. Other columns are ignored; without usable vectors
    there are no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    drawn = vectors.where("vec_id is not null and size(vector) > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    total = vectors.count()
    usable = _matrix(drawn.combine_chunks().to_batches()[0])[1] if drawn.num_rows else np.empty((0, 0))
    if not len(usable):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = spark.sparkContext.broadcast(fit(usable, total))
    size = usable.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                rows, values = _matrix(part, size)
                if len(rows):
                    ids = part.column(0).take(pa.array(rows)).to_numpy()
                    lists, away = own.nearest(values, max(COPIES, 16))
                    at, nth = np.nonzero(away[:, :COPIES] <= away[:, :1] * NEAR)
                    chosen = lists[at, nth]
                    yield _rows(chosen, ids[at] % own.splits[chosen], ids[at], False, values[at])

    def ask(everywhere: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = index.value
            for batch in batches:
                for k in range(0, batch.num_rows, 200):
                    part = batch.slice(k, 200)
                    rows, values = _matrix(part, size)
                    if not len(rows):
                        continue
                    ids = part.column(0).take(pa.array(rows)).to_numpy()
                    if everywhere:
                        at, chosen = (x.ravel() for x in np.indices((len(rows), len(own.centroids))))
                    else:
                        lists, away = own.nearest(values, READ)
                        at, nth = np.nonzero(away <= away[:, :1] * READ_NEAR)
                        chosen = lists[at, nth]
                    times = own.splits[chosen]
                    at, chosen = np.repeat(at, times), np.repeat(chosen, times)
                    parts = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                    yield _rows(chosen, parts, ids[at], True, values[at])

        return run

    def answers(asked: DataFrame, everywhere: bool) -> DataFrame:
        rows = vectors.mapInArrow(place, _ROWS).unionAll(asked.mapInArrow(ask(everywhere), _ROWS))
        found = rows.groupBy("list", "part").applyInArrow(_nearest_in_list(neighbours), "query_id long, vec_id long, score double")
        single = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        ranked = single.withColumn("rank", F.expr("row_number() over (partition by query_id order by score, vec_id)"))
        return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")

    asked = vectors.where(queries)
    found = stage(answers(asked, everywhere=False), "neighbours")
    # Small lists can hold fewer vectors than wanted; such queries read every list.
    enough = found.where(F.col("rank") == neighbours).select("query_id")
    few = asked.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    if few.isEmpty():
        return found
    return found.join(enough, "query_id", "left_semi").unionByName(answers(few, everywhere=True))
