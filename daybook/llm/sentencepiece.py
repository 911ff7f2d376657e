"""Encode and decode texts with a SentencePiece model of merge type.

Merging repeatedly joins the pair of neighbours whose joint piece scores best. Its
result can be found from the left without merging the whole text: two pieces may stand
next to each other exactly if merging their joint text gives these two again. The
encoder takes the longest piece at each place (all found by one Aho-Corasick pass),
falls back to shorter ones where neighbours do not fit, and marks places from which no
end can be reached in a bitfield, so that each is tried once.

No piece holds a space behind another character, so words are encoded one by one, each
distinct one once per Python worker.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import words as W

SPACE = "▁"
REMEMBERED = 1_000_000  # the first words seen by a worker, about 80 MB
NEIGHBOURS = 200_000  # pairs of pieces whose fit is kept per worker

_NOT_SPACE = np.ones(256, np.uint8)
_NOT_SPACE[0x20] = 0
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Each byte that is part of no character becomes a replacement character.
codecs.register_error("piece_bytes", lambda e: ("�", e.start + 1))


class Codec:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.end = model.eos_id()
        self.score: dict[str, float] = {}
        self.id: dict[str, int] = {}
        self.byte = [0] * 256
        self.surface: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self.surface.append(b"")
            elif model.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                if not model.is_unused(i):
                    self.id[piece], self.score[piece] = i, model.get_score(i)
        self.characters = {p for p in self.id if len(p) == 1}
        if any(SPACE in p.lstrip(SPACE) or not self.characters.issuperset(p) for p in self.id):
            raise ValueError("the model has pieces across words or of characters that are no pieces")
        self.fits: dict[tuple[str, str], bool] = {}
        pieces = [p for p in self.id if self.merge(p) == [p]]  # others never come out of merging
        self.find = ahocorasick.Automaton()
        for p in pieces:
            self.find.add_word(p, p)
        self.find.make_automaton()
        known = set(pieces)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in known), None) for p in pieces}
        self.words, self.ids, self.decimals = W.Known(REMEMBERED), W.Pieces(), W.Pieces()
        self.joins = np.empty(0, dtype=bool)  # words whose own last character counts as a space

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best score first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fit(self, left: str, right: str) -> bool:
        fit = self.fits.get((left, right))
        if fit is None:
            if len(self.fits) > NEIGHBOURS:
                self.fits.clear()
            fit = self.fits[left, right] = self.merge(left + right) == [left, right]
        return fit

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all pieces."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, piece in self.find.iter(text):
            longest[end + 1 - len(piece)] = piece  # matches come by their end, so the last is the longest
        open_places = bytearray(b"\xff" * (len(text) // 8 + 1))
        found: list[str] = []
        at, piece = 0, longest[0]
        while at < len(text):
            while piece is not None:
                end = at + len(piece)
                if open_places[end >> 3] >> (end & 7) & 1 and (not found or self._fit(found[-1], piece)):
                    break
                piece = self.shorter[piece]
            if piece is None:
                open_places[at >> 3] &= ~(1 << (at & 7))
                piece = found.pop()
                at -= len(piece)
            else:
                found.append(piece)
                at += len(piece)
                piece = longest[at]
        return found

    def encode_word(self, text: str) -> list[int]:
        """Ids of a word with its leading spaces; characters that are no pieces become bytes."""
        if self.characters.issuperset(text):
            return [self.id[p] for p in self._pieces(text)]
        ids: list[int] = []
        part = ""
        for c in text:
            if c in self.characters:
                part += c
                continue
            ids += [self.id[p] for p in self._pieces(part)] if part else []
            ids += [self.byte[b] for b in c.encode("utf-8", "replace")]
            part = ""
        return ids + ([self.id[p] for p in self._pieces(part)] if part else [])

    def encode_text(self, text: str) -> list[int]:
        """Ids of any text, without an end id."""
        if not text:
            return []
        return [i for w in _WORD.findall(SPACE + text.replace(" ", SPACE)) for i in self.encode_word(w)]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "piece_bytes")

    def encode(self, texts: pa.Array, first: int, stop: int) -> tuple[list[bytes], list[bytes]]:
        """Of each text: its ids as unsigned 32-bit integers, and in decimals with a space behind each."""
        words = W.split(texts, first, stop, classes=_NOT_SPACE)
        keys, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
        number = self.words.find(keys)
        if len(new := np.flatnonzero(number < 0)):
            strings = [words.string(i) for i in at[new].tolist()]
            found = [self.encode_text(t) for t in strings]
            self.joins = np.concatenate([self.joins, [t[-1] == SPACE for t in strings]])
            number[new] = self.words.add(keys[new])
            self.ids.add([np.array(i, "<u4").tobytes() for i in found])
            self.decimals.add([b"".join(b"%d " % x for x in i) for i in found])
        number = number[back]
        bounds = np.searchsorted(words.text, np.arange(words.texts + 1))
        ids, decimals = self.ids.join(number, bounds), self.decimals.join(number, bounds)
        # Words stand behind one space each, the first behind the model's own. Other texts are taken whole.
        spaces = np.diff(words.bounds) - np.bincount(words.text, weights=words.end - words.start, minlength=words.texts)
        starts = np.zeros(words.texts, dtype=bool)
        starts[words.text[words.start == words.bounds[words.text]]] = True
        inner = np.zeros(len(words.text), dtype=bool)
        inner[1:] = (words.text[1:] == words.text[:-1]) & (words.start[1:] - words.end[:-1] != 1)
        plain = starts & (spaces == words.count() - 1)
        plain[words.text[inner | self.joins[number]]] = False
        self.ids.keep(len(self.words))
        self.decimals.keep(len(self.words))
        self.joins = self.joins[: len(self.words)]
        for k in np.flatnonzero(~plain & (np.diff(words.bounds) > 0)).tolist():
            whole = self.encode_text(texts[first + k].as_py())
            ids[k], decimals[k] = np.array(whole, "<u4").tobytes(), b"".join(b"%d " % x for x in whole)
        return ids, decimals


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The worker's codec for a model file."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def round_trip(documents: DataFrame, model: str) -> DataFrame:
    """Encode every text, with an end id, and decode its ids.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces) and ``decoded_sha256`` (of the decoded text), one row per input row. Null
    texts count as empty; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        end = np.array([own.end], "<u4").tobytes()
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            texts = W.strings(batch.column(1))
            for first, stop in W.slices(texts, 2 * W.SLICE_BYTES):
                ids, decimals = own.encode(texts, first, stop)
                ids = [i + end for i in ids]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0)[first:stop],
                        "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                        "ids_sha256": [digest(d + b"%d" % own.end) for d in decimals],
                        "decoded_sha256": [digest(own.decode(np.frombuffer(i, "<u4").tolist()).encode()) for i in ids],
                    }
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
