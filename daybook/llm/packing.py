"""Pack token pieces into as few fixed-size sequences as possible.

Only the number of pieces of each length matters, so Spark counts lengths and the
problem that is left has a fixed size. Its linear program asks for how often to use
each configuration (a multiset of lengths that fits a sequence) so that all pieces
are covered. Multiplicative weights solve it: every length has a price, a knapsack
dynamic program finds the configurations worth most at these prices, and lengths
covered beyond their share get cheaper. Rounding uses whole multiples of all
configurations, of the full ones only, or of none, whichever takes the fewest
sequences, and fills what is left largest first. Tasks then look up the place of
each piece from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W
from daybook.llm.staging import stage
from daybook.llm.tokens import encoder

END_ID = 2
Plan = list[tuple[dict[int, int], int]]  # configurations (count by length) and how often each is used


def _best_fill(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest total value of lengths that fit in each room, and the index of one of them."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        total = values[: usable[room]] + best[room - lengths[: usable[room]]]
        k = int(np.argmax(total))
        best[room], choice[room] = total[k], k
    return best, choice


def _configurations(counts: np.ndarray, lengths: np.ndarray, capacity: int, rounds: int, rate: float) -> dict[tuple[int, ...], float]:
    """Fractional use of configurations (indices of lengths, ascending) that about covers ``counts``."""
    prices = lengths / capacity
    covered = np.zeros(len(lengths))
    use: dict[tuple[int, ...], float] = {}
    for step in range(1, rounds + 1):
        best, choice = _best_fill(prices, lengths, capacity)
        due = counts * step / rounds
        for k in np.argsort(-lengths):
            if covered[k] >= due[k] or prices[k] + best[capacity - lengths[k]] < (1 - rate) * best[capacity]:
                continue
            items, room = [int(k)], capacity - int(lengths[k])
            while choice[room] >= 0:
                items.append(int(choice[room]))
                room -= int(lengths[choice[room]])
            kinds, times = np.unique(items, return_counts=True)
            amount = min((due[k] - covered[k]) / times[kinds == k][0], (counts[kinds] / times).min())
            covered[kinds] += amount * times
            key = tuple(sorted(items))
            use[key] = use.get(key, 0.0) + amount
        prices = prices * np.exp(-rate * np.clip(covered / due - 1, -1, 1))
    return use


def plan(histogram: dict[int, int], capacity: int, rounds: int = 60, rate: float = 0.1) -> Plan:
    """Configurations that hold every piece exactly once. The work depends on ``capacity`` only."""
    out: Plan = []
    left = {length: n for length, n in histogram.items() if n}
    if full := left.pop(capacity, 0):
        out.append(({capacity: 1}, full))
    if left:
        lengths = np.array(sorted(left))
        counts = np.array([left[x] for x in lengths])
        use = _configurations(counts.astype(float), lengths, capacity, rounds, rate)
        tight = {items: n for items, n in use.items() if int(lengths[list(items)].sum()) == capacity}
        plans = [_round(chosen, counts, lengths, capacity) for chosen in (tight, use, {})]
        out += min(plans, key=lambda found: sum(times for _, times in found))
    return out


def _round(use: dict[tuple[int, ...], float], counts: np.ndarray, lengths: np.ndarray, capacity: int) -> Plan:
    """Whole multiples of the configurations, most used first, and what is left filled largest first."""
    out: Plan = []
    counts = counts.copy()
    for items in sorted(use, key=lambda i: (-use[i], i)):
        kinds, times = np.unique(items, return_counts=True)
        n = min(int(use[items]), int((counts[kinds] // times).min()))
        if n:
            counts[kinds] -= n * times
            out.append(({int(lengths[k]): int(t) for k, t in zip(kinds, times, strict=True)}, n))
    return out + _fill_largest_first({int(x): int(n) for x, n in zip(lengths, counts, strict=True) if n}, capacity)


def _fill_largest_first(left: dict[int, int], capacity: int) -> Plan:
    """Sequences started by the largest piece left and closed with the largest that fit, many at a time."""
    out: Plan = []
    lengths = sorted(left)
    while lengths:
        room, config = capacity, {}
        at = len(lengths) - 1
        while at >= 0:
            length = lengths[at]
            if n := min(room // length, left[length]):
                config[length] = n
                room -= n * length
            at = min(at, int(np.searchsorted(lengths, room, side="right"))) - 1
        times = min(left[x] // n for x, n in config.items())
        for x, n in config.items():
            left[x] -= n * times
        lengths = [x for x in lengths if left[x]]
        out.append((config, times))
    return out


def _places(plan: Plan) -> dict[str, np.ndarray]:
    """For runs of pieces of one length, in order: where each run begins and which places it takes."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for config, times in plan:
        offset = 0
        for length in sorted(config, reverse=True):
            rows.append((length, ranks.get(length, 0), config[length], sequence, offset))
            ranks[length] = ranks.get(length, 0) + config[length] * times
            offset += length * config[length]
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "sequence", "offset"), table.T.copy(), strict=True))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, each with a ``length`` from 1 to ``capacity``.

    Every piece gets a place, and a sequence's pieces lie next to each other from 0.
    An empty table gives no rows.
    """
    schema = pieces.schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - first
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield batch.append_column("_part", pa.array(np.full(len(length), part, np.int64))).append_column("_rank", pa.array(rank))

    def types(frame_schema) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame_schema)

    pieces = stage(pieces, "cut")  # tasks that also run the tokenizer would need two Python workers at once
    numbered = stage(pieces.mapInArrow(number, f"{types(schema)}, _part long, _rank long"), "pieces")
    counts = numbered.groupBy("length", "_part").count()
    before = counts.select(
        "length",
        "_part",
        F.expr("sum(count) over (partition by length order by _part) - count").alias("_before"),  # a row per task
    )
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan(histogram, capacity))
    start = places["length"] << 44 | places["rank"]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name)).to_numpy()
            length, rank = column("length"), column("_rank") + column("_before")
            run = np.searchsorted(start, length.astype(np.int64) << 44 | rank, side="right") - 1
            turn, place = np.divmod(rank - places["rank"][run], places["each"][run])
            yield (
                batch.select([f.name for f in schema])
                .append_column("sequence_id", pa.array(places["sequence"][run] + turn))
                .append_column("offset", pa.array(places["offset"][run] + place * length))
            )

    joined = numbered.join(before, ["length", "_part"]).select(*schema.names, "_rank", "_before")
    return joined.mapInArrow(put, f"{types(schema)}, sequence_id long, offset long")


def cut(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of every document's ids (its text's, then an end id), at most ``capacity`` long.

    A longer document is cut so that only its first piece may be shorter. Returns
    ``doc_id``, ``piece``, ``start`` (ids before the piece), ``length`` and
    ``ids_crc32``. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts, 2 * W.SLICE_BYTES):
                rows, piece, start, length, crc = [], [], [], [], []
                for k, ids in enumerate(tokens.encode(texts, first, stop)):
                    ids += end
                    total, begin = len(ids) // 4, 0
                    size = total % capacity or capacity
                    while begin < total:
                        rows.append(first + k)
                        piece.append(0 if begin == 0 else piece[-1] + 1)
                        start.append(begin)
                        length.append(size)
                        crc.append(zlib.crc32(ids[4 * begin : 4 * (begin + size)]))
                        begin, size = begin + size, capacity
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
