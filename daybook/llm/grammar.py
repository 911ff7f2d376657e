"""Store token ids grammar-compressed, with random access.

Re-Pair compression: the most frequent pairs of neighbouring symbols are replaced by
new symbols, again and again. Each block of a shard keeps its rules, the number of ids
each rule stands for, and the sequence that is left, so any range of ids can be read by
expanding only the symbols that cover it.

Shards are Parquet files in ascending document order. A row is one block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W
from daybook.llm.staging import stage
from daybook.llm.tokens import encoder

END_ID = 2
FIRST_RULE = 1 << 16  # symbols from here on are rules; ids lie below
BLOCK = 1 << 20  # ids gathered before a block is closed; a longer document is a block of its own
RULES_A_ROUND = 16384
LEAST = 6  # a rarer pair saves less than its rule takes
SLOT_BITS = 20  # of the table in which pairs are counted by hash

BLOCK_SCHEMA = (
    "shard long, block long, ids long, doc_id array<long>, n_tokens array<long>,"
    " rules array<int>, rule_lengths array<int>, sequence array<int>"
)


@dataclass
class Grammar:
    """Rules as pairs of symbols, the ids each stands for, and the compressed sequence."""

    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs until none is left."""
    sequence = ids.astype(np.int64)
    if len(ids) and sequence.max() >= FIRST_RULE:
        raise ValueError(f"ids must lie below {FIRST_RULE}")
    rules, lengths = np.empty((0, 2), np.int64), np.empty(0, np.int64)
    size = lambda symbols: np.where(symbols < FIRST_RULE, 1, lengths[np.maximum(symbols - FIRST_RULE, 0)] if len(lengths) else 1)
    # Replacing makes no other pair more frequent, so only pairs with a new symbol and
    # those that were frequent before are counted again.
    recount = np.ones(len(sequence), dtype=bool)
    while len(sequence) >= LEAST:
        places = np.flatnonzero(recount[:-1])
        pairs = sequence[places] << 32 | sequence[places + 1]
        slots = _slot(pairs)
        # Counting by hash first leaves few pairs to sort.
        maybe = np.flatnonzero((np.bincount(slots, minlength=1 << SLOT_BITS) >= LEAST)[slots])
        places, pairs, slots = places[maybe], pairs[maybe], slots[maybe]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(starts, append=len(ordered))
        starts, counts = starts[counts >= LEAST], counts[counts >= LEAST]
        if not len(starts):
            break
        best = ordered[starts[np.argsort(-counts, kind="stable")[:RULES_A_ROUND]]]
        # Of pairs that share a slot, all but the most frequent wait for another round.
        best = best[np.sort(np.unique(_slot(best), return_index=True)[1])]
        rule = np.full(1 << SLOT_BITS, -1, np.int32)
        rule[_slot(best)] = np.arange(len(best))
        chosen = rule[slots]
        own = np.flatnonzero(best[chosen] == pairs)  # -1 finds the last rule, whose slot is another
        at, chosen = places[own], chosen[own]
        # Pairs that overlap: every other one of a run, from its first.
        run = np.ones(len(at), dtype=bool)
        run[1:] = at[1:] != at[:-1] + 1
        begins = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - begins) % 2 == 0
        at, chosen = at[taken], chosen[taken]
        new = np.stack([best >> 32, best & 0xFFFFFFFF], axis=1)
        new_lengths = size(new[:, 0]) + size(new[:, 1])
        sequence[at] = FIRST_RULE + len(rules) + chosen
        recount[:] = False
        frequent = np.zeros(1 << SLOT_BITS, dtype=bool)
        frequent[_slot(ordered[starts])] = True
        recount[places[frequent[slots]]] = True
        left = np.ones(len(sequence), dtype=bool)
        left[at + 1] = False
        sequence, recount = sequence[left], recount[left]
        new_at = at - np.arange(len(at))
        recount[new_at] = recount[np.maximum(new_at - 1, 0)] = True
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, new_lengths])
    return Grammar(rules, lengths, sequence)


def _expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    while len(at := np.flatnonzero(symbols >= FIRST_RULE)):
        sizes = np.ones(len(symbols), np.int64)
        sizes[at] = 2
        firsts = (np.cumsum(sizes) - sizes)[at]
        pair = rules[symbols[at] - FIRST_RULE]
        symbols = np.repeat(symbols, sizes)
        symbols[firsts], symbols[firsts + 1] = pair[:, 0], pair[:, 1]
    return symbols


def read(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` .. ``stop - 1``, expanding only the symbols that cover them."""
    inner = grammar.sequence >= FIRST_RULE
    sizes = np.ones(len(inner), np.int64)
    sizes[inner] = grammar.lengths[grammar.sequence[inner] - FIRST_RULE]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    if stop <= start:
        return np.empty(0, np.uint32)
    skipped = start - int(ends[first] - sizes[first])
    return _expand(grammar.sequence[first:last], grammar.rules)[skipped : skipped + stop - start].astype(np.uint32)


def write(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of all documents, each closed by an end id, and return the stored blocks.

    ``documents`` needs ``doc_id`` and ``text``. Shards hold ascending ranges of
    ``doc_id`` (nulls first). Null texts count as empty; repeated rows are all kept, in
    any order among themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard = encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        block, owners, held, size = 0, [], [], 0

        def closed() -> pa.RecordBatch:
            grammar = compress(np.frombuffer(b"".join(held), "<u4"))
            lists = {
                "doc_id": owners,
                "n_tokens": [len(h) // 4 for h in held],
                "rules": grammar.rules.ravel(),
                "rule_lengths": grammar.lengths,
                "sequence": grammar.sequence,
            }
            kinds = {"doc_id": pa.int64(), "n_tokens": pa.int64()}
            columns = {k: pa.array([pa.array(v, kinds.get(k, pa.int64())).cast(kinds.get(k, pa.int32()))], pa.list_(kinds.get(k, pa.int32()))) for k, v in lists.items()}
            return pa.RecordBatch.from_pydict({"shard": [shard], "block": [block], "ids": [size]} | columns)

        for batch in batches:
            texts, ids = W.strings(batch.column(1)), batch.column(0).to_pylist()
            for first, stop in W.slices(texts, 2 * W.SLICE_BYTES):
                for k, own in enumerate(tokens.encode(texts, first, stop), first):
                    owners.append(ids[k])
                    held.append(own + end)
                    size += len(own) // 4 + 1
                    if size >= BLOCK:
                        yield closed()
                        block, owners, held, size = block + 1, [], [], 0
        if held:
            yield closed()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(run, BLOCK_SCHEMA), "token-shards")


def read_documents(blocks: DataFrame) -> DataFrame:
    """Every document as read from its block: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``."""
    sizes = blocks.select("shard", "block", "ids")
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("all"))
    before = shards.select("shard", F.expr("sum(all) over (order by shard) - all").alias("before"))  # a row per shard
    starts = sizes.join(before, "shard").select(
        "shard", "block", (F.col("before") + F.expr("sum(ids) over (partition by shard order by block) - ids")).alias("start")
    )
    placed = blocks.join(starts, ["shard", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                value = lambda name: batch.column(batch.schema.get_field_index(name))[k].values
                numbers = lambda name: value(name).to_numpy().astype(np.int64)
                grammar = Grammar(numbers("rules").reshape(-1, 2), numbers("rule_lengths"), numbers("sequence"))
                data = read(grammar).tobytes()
                sizes = numbers("n_tokens")
                ends = np.cumsum(sizes)
                cuts = (4 * np.concatenate([[0], ends])).tolist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": value("doc_id"),
                        "start": batch.column(batch.schema.get_field_index("start"))[k].as_py() + ends - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64()),
                    }
                )

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
