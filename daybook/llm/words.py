"""Words of many texts at once, as numpy arrays over Arrow string buffers.

Python tasks see texts in Arrow batches. Splitting and hashing every word of a
batch with array operations costs a few nanoseconds a byte, where a loop over
Python strings costs about a microsecond a word. All word classes used here are
defined on ASCII characters, so working on UTF-8 bytes is exact.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Bytes of text handled at once: the arrays of a slice take about 60 times as much.
SLICE_BYTES = 1 << 20
# Polynomials modulo 2 ** 64 give some long words of few letters equal hashes, so words
# of more bytes than this get a cryptographic one.
LONG_WORD = 64

# Class of each byte: words lie between bytes of class 0 and end where classes 1 and 2
# meet. Bytes of a further class, 4, stay with their neighbours.
NOT_BLANK = np.ones(256, np.uint8)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = 0
WORD_OR_MARK = np.full(256, 2, np.uint8)
WORD_OR_MARK[[0x20, *range(0x09, 0x0E)]] = 0
WORD_OR_MARK[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# One random 64-bit value per byte value keeps the polynomial hash free of the
# regularities of small integers.
_VALUES = np.random.default_rng(20240117).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if n > len(_powers[base]):
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly, so that their order and low bits are random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of ``texts`` consecutive texts, in order.

    ``text`` is the index of each word's text, ``start`` and ``end`` its bytes in
    ``data``, ``hash`` a 64-bit hash of its bytes, ``bounds`` the byte offsets of
    the texts in ``data``.
    """

    texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def count(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.texts)

    def string(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def strings(column: pa.Array) -> pa.Array:
    """A string column without nulls (null: empty), with 64-bit offsets."""
    return column.cast(pa.large_string()).fill_null("")


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``strings()`` output with about ``most`` bytes each; a longer text is alone."""
    ends = _offsets(texts)[1:]
    row = 0
    while row < len(texts):
        begun = ends[row - 1] if row else _offsets(texts)[0]
        stop = max(row + 1, int(np.searchsorted(ends, begun + most, side="right")))
        yield row, stop
        row = stop
    _give_back()


def _give_back() -> None:
    """Return freed memory to the system: Python workers live on, and others need it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
        trim(0)


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of texts first .. stop-1, and their offsets in those bytes."""
    offsets = _offsets(texts)[first : stop + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, first: int, stop: int, lower: bool = False, classes: np.ndarray = NOT_BLANK) -> Words:
    """Words of texts first .. stop-1, as ``classes`` tells them apart.

    ``lower`` lower-cases A-Z before hashing.
    """
    data, bounds = text_bytes(texts, first, stop)
    if lower:
        data = _LOWER[data]
    n = len(data)
    kind = np.zeros(n + 2, np.uint8)
    kind[1:-1] = classes[data]
    own = kind[1:-1]
    # Between bytes i - 1 and i, if neither is of class 0.
    meet = kind[1:] + kind[:-1] == 3
    begins = (own != 0) & ((kind[:-2] == 0) | meet[:-1])
    stops = (own != 0) & ((kind[2:] == 0) | meet[1:])
    full = bounds[1:] > bounds[:-1]
    begins[bounds[:-1][full]] = own[bounds[:-1][full]] != 0
    stops[bounds[1:][full] - 1] = own[bounds[1:][full] - 1] != 0
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(_BASE, n), out=sums[1:])
    inverse = _power(pow(_BASE, -1, 2**64), n + 1)
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    for k in np.flatnonzero(end - start > LONG_WORD).tolist():
        hashes[k] = int.from_bytes(blake2b(data[start[k] : end[k]], digest_size=8).digest(), "little")
    text = np.searchsorted(bounds, start, side="right") - 1
    return Words(stop - first, text, start, end, hashes, data, bounds)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within one text, and the index of its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + words.hash[k : k + n]
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mix(joined[at]), at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of every text: sorted hashes, and the offsets of each text's hashes.

    A text of fewer words has its whole word sequence as its only element; a text
    without words has none.
    """
    hashes, at = windows(words, size)
    text = words.text[at]
    counts = words.count()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        firsts = np.searchsorted(words.text, short)
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            extra[more] = extra[more] * np.uint64(_BASE) + words.hash[firsts[more] + k]
        hashes = np.concatenate([hashes, mix(extra + counts[short].astype(np.uint64))])
        text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    if len(hashes):
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(words.texts + 1))


class Pieces:
    """A growing list of byte strings from which many can be joined at once."""

    def __init__(self) -> None:
        self.data = np.empty(1 << 20, np.uint8)
        self.ends = np.zeros(1, np.int64)

    def add(self, strings: list[bytes]) -> None:
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)))
        while len(ends) and ends[-1] > len(self.data):
            self.data = np.concatenate([self.data, np.empty_like(self.data)])
        joined = b"".join(strings)
        self.data[self.ends[-1] : self.ends[-1] + len(joined)] = np.frombuffer(joined, np.uint8)
        self.ends = np.concatenate([self.ends, ends])

    def keep(self, count: int) -> None:
        """Forget all but the first ``count`` strings."""
        self.ends = self.ends[: count + 1]

    def join(self, numbers: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The strings ``numbers`` joined, one result for each range of ``bounds``."""
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.ends[numbers] - ends[:-1], sizes) + np.arange(ends[-1])
        data = self.data[at].tobytes()
        cuts = ends[bounds].tolist()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Known:
    """Numbers of the first ``most`` hashes added, in 12 bytes each."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.keys = np.empty(0, np.uint64)
        self.numbers = np.empty(0, np.int32)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each hash, -1 for new ones."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], -1).astype(np.int64)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Numbers for new distinct hashes in ascending order; once full, they are not remembered."""
        numbers = len(self.keys) + np.arange(len(keys))
        if len(self.keys) >= self.most:
            return numbers
        at = np.searchsorted(self.keys, keys)
        self.keys, self.numbers = np.insert(self.keys, at, keys), np.insert(self.numbers, at, numbers)
        return numbers
