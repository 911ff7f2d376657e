"""Quality rules run as a short-circuit cascade.

Each text is measured once (words, symbols, repeated lines and word windows). The
rules then look at the texts that no earlier rule has rejected. Their order comes
from a sample: the rule that rejects most texts per second of its own run time goes
first, then the next among the texts it leaves. A text is kept if no rule rejects
it, so the order changes the cost and never the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[range(0x41, 0x5B)] = True
_SMALL = np.zeros(256, dtype=bool)
_SMALL[range(0x61, 0x7B)] = True


@dataclass
class Texts:
    """Some texts as joined UTF-8 bytes, with their measures by name."""

    data: np.ndarray
    bounds: np.ndarray
    measures: dict[str, np.ndarray]

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Bytes of each text for which the table ``wanted`` holds."""
        return _sums(wanted[self.data], self.bounds)

    def take(self, rows: np.ndarray) -> Texts:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Texts(self.data[at], bounds, {k: v[rows] for k, v in self.measures.items()})


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _symbols(t: Texts) -> np.ndarray:
    return 10 * t.measures["n_symbols"] > 3 * t.measures["n_words"]


def _word_length(t: Texts) -> np.ndarray:
    chars, words = t.measures["word_chars"], t.measures["n_words"]
    return (chars < 2 * words) | (chars > 20 * words)


def _repeated_lines(t: Texts) -> np.ndarray:
    lines = t.count(np.arange(256) == ord("\n")) + 1
    return 10 * t.measures["n_dup_lines"] > 4 * lines


def _few_letters(t: Texts) -> np.ndarray:
    """Fewer than half of the bytes in words are letters."""
    return 2 * t.count(_LETTER) < t.count(W.NOT_BLANK.astype(bool))


def _shouting(t: Texts) -> np.ndarray:
    return t.count(_CAPITAL) > t.count(_SMALL)


def _exclamations(t: Texts) -> np.ndarray:
    return 5 * t.count(np.arange(256) == ord("!")) > 2 * t.measures["n_words"]


Rule = Callable[[Texts], np.ndarray]
RULES: dict[str, Rule] = {
    "symbols": _symbols,
    "word_length": _word_length,
    "repeated_lines": _repeated_lines,
    "few_letters": _few_letters,
    "shouting": _shouting,
    "exclamations": _exclamations,
}


def _repeated_words(words: W.Words) -> np.ndarray:
    """Words of each text inside three-word windows that occur twice or more in it."""
    hashes, at = W.windows(words, 3)
    marked = np.zeros(len(words.text), dtype=bool)
    if len(at):
        own = hashes ^ W.mix(words.text[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(own)
        same = own[order][1:] == own[order][:-1]
        again = np.zeros(len(at), dtype=bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        for k in range(3):
            marked[at[again] + k] = True
    return np.bincount(words.text[marked], minlength=words.texts)


def _repeated_line_count(text: str) -> int:
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.encode("utf-8", "replace").split()]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, first: int, stop: int) -> Texts:
    """Measures of texts first .. stop-1."""
    words = W.split(texts, first, stop)
    n_words = words.count()
    starts_character = (np.arange(256) & 0xC0) != 0x80
    measures = {
        "n_words": n_words,
        "word_chars": _sums((starts_character & W.NOT_BLANK.astype(bool))[words.data], words.bounds),
        "n_symbols": _sums(SYMBOLS[words.data], words.bounds),
        "n_dup_lines": np.array([_repeated_line_count(x) for x in texts[first:stop].to_pylist()], np.int64),
        "n_repeat_words": _repeated_words(words),
    }
    return Texts(words.data, words.bounds, measures)


def base_failed(t: Texts, min_words: int) -> np.ndarray:
    """Too few words, or most of them in repeated windows."""
    n = t.measures["n_words"]
    return (n < min_words) | (100 * t.measures["n_repeat_words"] > 50 * n)


def _cascade(t: Texts, alive: np.ndarray, order: list[str]) -> np.ndarray:
    """Which of the texts ``alive`` pass every rule."""
    kept = np.zeros(len(alive), dtype=bool)
    rows = np.flatnonzero(alive)
    for name in order:
        if not len(rows):
            break
        rows = rows[~RULES[name](t.take(rows))]
    kept[rows] = True
    return kept


def order_rules(documents: DataFrame, sample_rows: int = 5000, seed: int = 7) -> list[str]:
    """Rules by rejections per second, each judged on the sampled texts that the rules before it leave.

    About ``sample_rows`` rows are sampled; tasks return sums only.
    """
    names = list(RULES)

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = W.strings(batch.column(0))
            for first, stop in W.slices(texts):
                t = measure(texts, first, stop)
                pattern, seconds = np.zeros(stop - first, np.int64), []
                for k, name in enumerate(names):
                    began = time.perf_counter()
                    pattern |= RULES[name](t.take(np.arange(stop - first))).astype(np.int64) << k
                    seconds.append(time.perf_counter() - began)
                found, counts = np.unique(pattern, return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"pattern": found, "n": counts, "seconds": [[s * n / (stop - first) for s in seconds] for n in counts]}
                )

    total = documents.count()
    rows = (
        documents.select(F.col("text").cast("string"))
        .sample(fraction=min(1.0, sample_rows / max(total, 1)), seed=seed)
        .mapInArrow(trial, "pattern long, n long, seconds array<double>")
        .groupBy("pattern")
        .agg(F.sum("n").alias("n"), *(F.sum(F.col("seconds")[k]).alias(f"s{k}") for k in range(len(names))))
        .collect()  # one row per combination of rules at most
    )
    order: list[str] = []
    cost = [sum(r[f"s{k}"] for r in rows) + 1e-9 for k in range(len(names))]
    while len(order) < len(names):
        left = [r for r in rows if not any(r["pattern"] >> names.index(x) & 1 for x in order)]
        gain = {x: sum(r["n"] for r in left if r["pattern"] >> k & 1) / cost[k] for k, x in enumerate(names) if x not in order}
        order.append(max(gain, key=lambda x: (gain[x], -cost[names.index(x)])))
    return order


def judge(documents: DataFrame, min_words: int = 50, order: list[str] | None = None) -> DataFrame:
    """One row per document: its id, measures, ``base_failed`` and ``kept``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and so fails; repeated rows are judged each; an empty table
    gives no rows.
    """
    order = order_rules(documents) if order is None else order

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts):
                t = measure(texts, first, stop)
                failed = base_failed(t, min_words)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column(0)[first:stop]}
                    | {k: t.measures[k].astype(np.int64) for k in MEASURES}
                    | {"base_failed": failed, "kept": _cascade(t, ~failed, order)}
                )

    schema = "doc_id long, " + "".join(f"{k} long, " for k in MEASURES) + "base_failed boolean, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def keep_good(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns. Needs no shuffle."""
    order = order_rules(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = W.strings(batch.column(batch.schema.get_field_index("text")))
            for first, stop in W.slices(texts):
                t = measure(texts, first, stop)
                yield batch.slice(first, stop - first).filter(pa.array(_cascade(t, ~base_failed(t, min_words), order)))

    return documents.mapInArrow(run, documents.schema)
