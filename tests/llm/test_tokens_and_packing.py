import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from daybook.llm import grammar, packing
from daybook.llm import words as W
from daybook.llm.tokens import Encoder
from tests.llm.conftest import ODD, prose, table


def reference(path, text):
    ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


TEXTS = [*ODD, (20, "a  b \n c"), (21, " lead"), (22, "trail "), (23, "it's don't 12ab3\n\nThe"), (24, "q<|endoftext|> b"), (25, prose(1, 1500))]


def test_words_with_other_marks_are_not_learned_again(tokenizers):
    column = W.strings(pa.array(["over the hill", "over, the\nhill. (over) hill!"]))
    tokens = Encoder(os.path.join(tokenizers, "word_bpe_49k.json"))
    tokens.encode(column, 0, 1)
    assert len(tokens.words) == 3
    tokens.encode(column, 1, 2)
    assert len(tokens.words) == 3 + len([",", ".", "(", ")", "!"])


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(tokenizers, file):
    # Random strings made up to hold what could join neighbouring words or look like a special token.
    draw = random.Random(3)
    parts = ["a", "B", " ", "  ", "\n", "\t", "'", "'s", "s", ",", "=", "\u0338", "É", "ß", "J\u030c", "<|startoftext|>", "é", "́", "\x00", "\x01", "<|", "<|endoftext|>", "3", "...", "　", "\xa0", "中", "\U0001f600", "İ"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]
    path = os.path.join(tokenizers, file)
    column, found, tokens = W.strings(pa.array(texts)), [], Encoder(path)
    for first, stop in W.slices(column, 5000):
        found += tokens.encode(column, first, stop)
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [w.ids for w in whole]


def test_pieces_and_places(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = packing.pack(packing.cut(table(spark, TEXTS), path, 64), 64).collect()
    expected = []
    for key, text in TEXTS:
        ids = reference(path, text)
        start, size, piece = 0, len(ids) % 64 or 64, 0
        while start < len(ids):
            expected.append((key, piece, start, size, zlib.crc32(ids[start : start + size].tobytes())))
            start, size, piece = start + size, 64, piece + 1
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r)[:5] for r in rows), key=order) == sorted(expected, key=order)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1


@pytest.mark.parametrize("histogram", [{}, {10: 1}, {7: 1000, 3: 1}, {5: 333, 6: 500, 4: 77, 9: 2}, {10: 5, 1: 3}])
def test_plan_holds_every_piece_once(histogram):
    plan = packing.plan(dict(histogram), 10)
    held = {}
    for config, times in plan:
        assert times > 0 and sum(length * n for length, n in config.items()) <= 10
        for length, n in config.items():
            held[length] = held.get(length, 0) + n * times
    assert held == histogram


def test_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 1025, 20_000), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    used = sum(times for _, times in packing.plan(dict(histogram), 1024))
    assert used <= 1.02 * (lengths * counts).sum() / 1024


def test_few_lengths_that_never_fill_a_sequence():
    used = sum(times for _, times in packing.plan({400: 6000, 300: 12000}, 1024))
    assert used <= 6000 * 1.01


def test_stored_ids_round_trip(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = grammar.read_documents(grammar.write(table(spark, TEXTS), path)).collect()
    start, expected = 0, []
    for key, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = reference(path, text)
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected


@pytest.mark.parametrize("ids", [[], [7], [1] * 999, [1, 2, 3] * 50 + [4, 1, 2], list(range(300)) * 8])
def test_grammar_reads_any_range(ids):
    ids = np.array(ids, np.uint32)
    stored = grammar.compress(ids)
    assert (grammar.read(stored) == ids).all()
    for start in range(0, len(ids), 37):
        assert (grammar.read(stored, start, min(start + 50, len(ids))) == ids[start : start + 50]).all()


def test_no_frequent_pair_is_left():
    ids = np.tile(np.random.default_rng(3).permutation(1000), 300)
    stored = grammar.compress(ids)
    _, counts = np.unique(np.stack([stored.sequence[:-1], stored.sequence[1:]]), axis=1, return_counts=True)
    assert not (counts >= grammar.LEAST).any() and len(stored.sequence) < len(ids) // 64
    assert (grammar.read(stored) == ids).all()


def test_empty_tables(spark, tokenizers):
    none = table(spark, [])
    assert packing.pack(packing.cut(none, os.path.join(tokenizers, "byte_bpe_50k.json"), 64), 64).count() == 0
    assert grammar.read_documents(grammar.write(none, os.path.join(tokenizers, "word_bpe_49k.json"))).count() == 0


def test_long_words_of_two_letters_are_told_apart(tokenizers):
    # Thue-Morse words: their polynomial hashes modulo 2 ** 64 are equal for every base.
    bits = [bin(k).count("1") & 1 for k in range(2048)]
    texts = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    column = W.strings(pa.array(texts))
    assert len(set(W.split(column, 0, 2).hash.tolist())) == 2
    for file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizers, file)
        found = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(path).encode(column, 0, 2)]
        assert found == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
