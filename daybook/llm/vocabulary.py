"""Words of many texts at once, told apart by their bytes rather than by a hash."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm import words as W

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Spans:
    """The words of ``texts`` consecutive texts, in order.

    ``text`` is the index of each word's text, ``start`` its first byte in ``data``;
    ``first`` holds each text's first word, and the number of words. ``joined`` holds
    all words with a space behind each; word ``i`` begins at ``at[i]`` there.
    """

    texts: int
    text: np.ndarray
    start: np.ndarray
    first: np.ndarray
    data: np.ndarray
    joined: np.ndarray
    at: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """The number of each word, and the distinct words (a space behind each) by number."""
        buffers = [None, pa.py_buffer(self.at), pa.py_buffer(self.joined)]
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self), buffers).dictionary_encode()
        return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary

    def phrases(self, word: np.ndarray, size: np.ndarray) -> pa.Array:
        """The ``size`` words from each given one, joined by single spaces."""
        begin = self.at[word]
        length = np.maximum(self.at[word + size] - 1 - begin, 0)
        offsets = np.concatenate([[0], np.cumsum(length)])
        data = self.joined[np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(word), pa.py_buffer(offsets), pa.py_buffer(data))


def spans(texts: pa.Array, first: int, stop: int, inside: np.ndarray) -> Spans:
    """Words of texts first .. stop-1 (as from ``words.strings``), A-Z lower-cased: runs of bytes for which the table ``inside`` holds."""
    data, bounds = W.text_bytes(texts, first, stop)
    data = _LOWER[data]
    own = np.zeros(len(data) + 2, dtype=bool)
    own[1:-1] = inside[data]
    begins, stops = own[1:-1] & ~own[:-2], own[1:-1] & ~own[2:]
    full = bounds[1:] > bounds[:-1]  # words end with their text
    edge = bounds[:-1][full]
    begins[edge] = own[1:-1][edge]
    edge = bounds[1:][full] - 1
    stops[edge] = own[1:-1][edge]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(stops) + 1 - start
    at = np.concatenate([[0], np.cumsum(length + 1)])
    joined = np.full(at[-1], ord(" "), np.uint8)
    joined[np.arange(at[-1] - len(start)) + np.repeat(np.arange(len(start)), length)] = data[own[1:-1]]
    firsts = np.searchsorted(start, bounds)
    return Spans(stop - first, np.repeat(np.arange(stop - first), np.diff(firsts)), start, firsts, data, joined, at)


def names(distinct: pa.Array) -> pa.Array:
    """The distinct words of ``Spans.encode`` as strings."""
    return pc.utf8_rtrim(distinct.cast(pa.large_string()), characters=" ")
