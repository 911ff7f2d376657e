"""Token ids of many texts with a public tokenizer file, one encoding per distinct word.

The tokenizers split a text into runs of letters, digits and marks, with at most one
space before each, and encode every run by itself. So a text's ids are those of its
words, joined. Each distinct word is encoded once per Python worker and remembered;
array operations put the ids of a batch together. Texts are cut only where this holds
whatever the characters are; others go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from daybook.llm import words as W

REMEMBERED = 1_200_000  # the first words seen by a worker: about 60 MB
TOGETHER = 256  # new words encoded as one text

_NOT_SPACE = np.ones(256, np.uint8)
_NOT_SPACE[0x20] = 0

# Where a tokenizer drops white space, no piece reaches from an ASCII letter (1) to another
# ASCII character (2), but for apostrophes.
_LETTER_OR_MARK = np.full(256, 4, np.uint8)
_LETTER_OR_MARK[[0x20, *range(0x09, 0x0E)]] = 0
_LETTER_OR_MARK[[*range(0x21, 0x27), *range(0x28, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2
_LETTER_OR_MARK[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1

# Before a space behind a visible character.
_CUT = re.compile(r"(?<=\S)(?= )")
# Stands between words encoded as one text. No tokenizer joins a control character
# behind a space with its neighbours, and its last id stands for nothing else.
_MARK = "\x01"

# Tokenizers that mark word ends drop spaces and lower-case texts. For words of these
# characters, which no normal form joins, their pieces are known without them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"[\t\n\r!-&(-~{_LETTERS}]+")
_PIECE = re.compile(rf"[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = None
        if end := self.tokenizer.model.end_of_word_suffix:
            self.pieces = Tokenizer(self.tokenizer.model)
            self.pieces.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends[[number for token, number in vocabulary.items() if token.endswith(end)]] = True
        self.words, self.ids = W.Known(REMEMBERED), W.Pieces()
        self.mark = self.tokenizer.encode(f" {_MARK}", add_special_tokens=False).ids
        self.blank_end = np.empty(0, dtype=bool)

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _spaced(self, words: list[str]) -> list[bytes]:
        """Ids of words that each have a space before them."""
        out: list[bytes] = []
        for k in range(0, len(words), TOGETHER):
            text = "".join(f" {w} {_MARK}" for w in words[k : k + TOGETHER])
            data = self._whole([text])[0]
            marks = np.flatnonzero(np.frombuffer(data, "<u4") == self.mark[-1]) + 1
            ends = (4 * (marks - len(self.mark))).tolist()
            out += [data[a:b] for a, b in zip([0, *(4 * marks[:-1]).tolist()], ends, strict=True)]
        return out

    def _plain(self, words: list[str]) -> list[bytes]:
        """Ids of words of plain characters only, for a tokenizer that marks word ends."""
        pieces = [_PIECE.findall(w.lower()) for w in words]
        texts = [" ".join(chain.from_iterable(pieces[k : k + TOGETHER])) for k in range(0, len(pieces), TOGETHER)]
        data = b"".join(np.array(x.ids, "<u4").tobytes() for x in self.pieces.encode_batch_fast(texts, add_special_tokens=False))
        ends = np.concatenate([[0], np.flatnonzero(self.ends[np.frombuffer(data, "<u4")]) + 1])
        cuts = (4 * ends[np.cumsum([0, *map(len, pieces)])]).tolist()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _learn(self, words: list[str], first: np.ndarray) -> list[bytes]:
        """Ids of new words. Those at the start of a text have no space before them."""
        if self.pieces is not None:
            plain = np.fromiter((_PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
            ids = np.empty(len(words), object)
            ids[plain] = self._plain([w for w, p in zip(words, plain, strict=True) if p])
            ids[~plain] = self._marked([w for w, p in zip(words, plain, strict=True) if not p], first[~plain])
            return ids.tolist()
        return self._marked(words, first)

    def _marked(self, words: list[str], first: np.ndarray) -> list[bytes]:
        """Ids of any words, as the whole tokenizer sees them."""
        alone = first | np.fromiter((_MARK in w or "<|" in w for w in words), bool, len(words))
        ids = np.empty(len(words), object)
        ids[alone] = self._whole([w if f else f" {w}" for w, f, a in zip(words, first, alone, strict=True) if a])
        ids[~alone] = self._spaced([w for w, a in zip(words, alone, strict=True) if not a])
        return ids.tolist()

    def _numbers(self, words: W.Words, first: np.ndarray) -> np.ndarray:
        """Number of each word; new ones are encoded. first: those at the start of a text, without a space."""
        # Counting in a hash table leaves only distinct words to sort.
        distinct = pa.array(np.where(first, ~words.hash, words.hash)).dictionary_encode()
        keys, back = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
        at = np.empty(len(keys), np.int64)
        at[back[::-1]] = np.arange(len(back) - 1, -1, -1)
        order = np.argsort(keys)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        keys, at, back = keys[order], at[order], place[back]
        found = self.words.find(keys)
        new = np.flatnonzero(found < 0)
        if len(new):
            at = at[new]
            data = words.data.tobytes()
            texts = b" ".join(data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)).decode().split(" ")
            ids = self._learn(texts, first[at])
            found[new] = self.words.add(keys[new])
            self.ids.add(ids)
            self.blank_end = np.concatenate([self.blank_end, [t[-1].isspace() for t in texts]])
        return found[back]

    def _special(self, words: W.Words) -> np.ndarray:
        """Whether each text may name a special token, which is not to be cut."""
        at = np.flatnonzero(words.data[:-1] == ord("<"))
        at = at[words.data[at + 1] == ord("|")]
        return np.bincount(np.searchsorted(words.bounds, at, side="right") - 1, minlength=words.texts) > 0

    def _uncut(self, words: W.Words, number: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether each text has more than single spaces: texts are not cut behind white space, so it goes whole."""
        gap = np.zeros(len(first), np.int64)
        gap[1:] = words.start[1:] - words.end[:-1]
        gap[first] = 1 + words.start[first] - words.bounds[words.text[first]]
        odd = (gap != 1) | (self.blank_end[number] & ~last) | (last & (words.end != words.bounds[words.text + 1]))
        return np.bincount(words.text, weights=odd, minlength=words.texts) + (words.count() == 0) > 0

    def encode(self, texts: pa.Array, start: int, stop: int) -> list[bytes]:
        """Ids of texts start .. stop-1 of a column from :func:`daybook.llm.words.strings`."""
        words = W.split(texts, start, stop, classes=_NOT_SPACE if self.pieces is None else _LETTER_OR_MARK)
        if not len(words.hash):
            return self._whole(texts[start:stop].to_pylist())
        first, last = np.ones(len(words.hash), dtype=bool), np.ones(len(words.hash), dtype=bool)
        first[1:] = last[:-1] = words.text[1:] != words.text[:-1]
        number = self._numbers(words, first if self.pieces is None else np.zeros(len(first), dtype=bool))
        out = self.ids.join(number, np.searchsorted(words.text, np.arange(words.texts + 1)))
        whole = self._uncut(words, number, first, last) if self.pieces is None else self._special(words)
        self.ids.keep(len(self.words))
        self.blank_end = self.blank_end[: len(self.words)]
        for k in np.flatnonzero(whole).tolist():
            out[k] = b"".join(self._whole(_CUT.split(texts[start + k].as_py())))
        return out


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
