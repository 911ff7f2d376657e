import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from daybook.llm import language_model, neighbours
from tests.conftest import data_dir
from tests.llm.conftest import ODD, table


def exact(rows, queries, count):
    usable = {k: np.array(v, float) for k, v in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in [k for k in usable if queries(k)]:
        away = sorted((math.sqrt(((usable[k] - usable[q]) ** 2).sum()), k) for k in usable if k != q)
        found[q] = away[:count]
    return found


def test_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.7).tolist()) for i in range(3000)]
    found = neighbours.search(table(spark, rows, "embedding", "vec_id", "array<float>"), "vec_id % 50 = 0").collect()
    rows = [(k, np.float32(v).tolist()) for k, v in rows]
    right = exact(rows, lambda k: k % 50 == 0, 10)
    mine = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        mine.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert all(m == sorted(m) and len(m) == 10 for m in mine.values())
    common = sum(len({k for _, k in mine[q]} & {k for _, k in right[q]}) for q in right)
    assert common >= 0.9 * 10 * len(right)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0])]
    rows += [(7, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), *[(k, [1.0, 0.5]) for k in range(30, 10, -1)], (100, [2.0, 0.0])]
    found = neighbours.search(table(spark, rows, "embedding", "vec_id", "array<double>")).collect()
    ranked = lambda q: [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
    assert ranked(0) == [(k, k + 10, 0.5) for k in range(1, 11)]  # equally near: the smaller ids
    assert [r[1] for r in ranked(100)] == [0, *range(11, 20)]
    few = neighbours.search(table(spark, rows[:7] + rows[-1:], "embedding", "vec_id", "array<double>"))
    assert sorted((r["query_id"], r["vec_id"]) for r in few.collect()) == [(0, 100), (100, 0)]
    assert neighbours.search(table(spark, [], "embedding", "vec_id", "array<double>")).count() == 0


def base_scores(texts):
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in texts]
    out = [zlib.crc32(b"" if k is None else str(k).encode()) % 7 == 2 for k, _ in texts]
    counts = Counter(t for ts, held in zip(tokens, out, strict=True) if not held for t in ts)
    total = sum(counts.values())
    score = lambda ts: sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts)
    return [(k, held, len(ts), sum(counts[t] > 0 for t in ts), total, score(ts)) for (k, _), held, ts in zip(texts, out, tokens, strict=True)]


def test_counts_and_base_scores(spark, monkeypatch):
    texts = [*ODD, *((100 + i, f"the cat {i} sat on the mat {i % 3}") for i in range(60))]
    order = lambda r: (r[0] is None, r[0] or 0)
    for common in (1 << 20, 16):  # rare words looked up, or joined
        monkeypatch.setattr(language_model, "COMMON", common)
        rows = [tuple(r) for r in language_model.score(table(spark, texts), steps=2).collect()]
        assert len(rows) == len(texts)
        for got, right in zip(sorted(rows, key=order), sorted(base_scores(texts), key=order), strict=True):
            assert got[:5] == right[:5] and math.isclose(got[5], right[5], rel_tol=1e-9)
            assert got[6] < 0
    assert language_model.score(table(spark, [])).count() == 0


def test_model_beats_word_counts_on_held_out_text(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    base, model = language_model.score(documents).where("held_out").agg({"base_score": "sum", "score": "sum"}).select("sum(base_score)", "sum(score)").first()
    assert model > base * 0.93


def trained(documents, steps):
    documents = documents.select("doc_id", "text")
    return language_model.train(documents, language_model.prepare(language_model.count_words(documents)), steps)


def test_probabilities_sum_to_one(spark, monkeypatch):
    texts = [(i, f"a b a c d a b {'x' * (i % 5 + 1)}") for i in range(40)]
    counts = Counter(t for k, text in texts if zlib.crc32(str(k).encode()) % 7 != 2 for t in [*text.split(), None])
    words = pa.array([w for w in counts if w])
    hashes = np.unique(language_model._tokens(words.cast(pa.large_string()), 0, len(words))[0])
    codes = np.arange(language_model.CODES)
    for common in (1 << 20, 4):  # rare words with classes by their counts, or by their hashes
        monkeypatch.setattr(language_model, "COMMON", common)
        model = trained(table(spark, texts), 3)
        assert model.distinct == len(hashes) and np.abs(model.weights).max() > 0.1
        assert math.isclose(model.mass.sum(), model.tokens + model.distinct + 1)
        for first in hashes[:4]:
            for second in hashes[:4]:
                before = language_model.contexts(np.array([second, first, first]), np.zeros(3, int))[:, 2:]
                gain = model.gain(codes, np.repeat(before, len(codes), axis=1))
                assert math.isclose((model.mass / model.mass.sum() * 10**gain).sum(), 1, rel_tol=1e-4)


def plain_gains(model, texts, steps):
    """Gain of each text over word counts, from dictionaries of whole words instead of hashed tables."""
    digits = lambda code: [(code >> 8, ()), (code >> 4 & 15, (code >> 8,)), (code & 15, (code >> 8, code >> 4 & 15))]
    tokens, learned, weights = {}, [], {}
    for k, text in texts:
        hashes = language_model._tokens(pa.array([text], pa.large_string()), 0, 1)[0]
        codes, words = model.look_up(hashes)[1].tolist(), [None, None, *text.split(), "end"]
        tokens[k] = [(d, p, [(p, "one", b), (p, "two", a), (p, "both", a, b)]) for c, a, b in zip(codes, words, words[1:], strict=False) for d, p in digits(c)]
        if zlib.crc32(str(k).encode()) % 7 != 2:
            learned += tokens[k]

    def alone(path):
        mass = np.array([model.mass.reshape([16] * 3)[(*path, d)].sum() for d in range(16)])
        return mass / mass.sum()

    def chances(path, features):
        out = alone(path) * np.exp(sum(weights.get(f, np.zeros(16)) for f in features))
        return out / out.sum()

    for _ in range(steps):
        seen, expected = {}, {}
        for digit, path, features in learned:
            there = chances(path, features)
            for f in features:
                seen.setdefault(f, np.zeros(16))[digit] += 1
                expected[f] = expected.get(f, 0) + there
        moved = {f: np.log((seen[f] + 16 * alone(f[0])) / (expected[f] + 16 * chances(f[0], [f]))) for f in seen}
        weights = {f: weights.get(f, 0) + 0.6 * m for f, m in moved.items()}
    return {k: sum(math.log10(chances(path, features)[digit] / alone(path)[digit]) for digit, path, features in found) for k, found in tokens.items()}


def test_no_more_sums_are_sent_than_there_are_cores(spark):
    documents = table(spark, [(k, "one two three") for k in range(400)], "text").repartition(50)
    model = language_model.prepare(language_model.count_words(documents))

    def once_a_task(model, code, context, sums):
        sums[0, 0, 0, 0] = 1

    tasks = language_model._summed(documents, model, once_a_task)[0, 0, 0, 0]
    assert 1 <= tasks <= spark.sparkContext.defaultParallelism


def test_scores_match_a_plain_version(spark):
    texts = [(i, " ".join(["red", "fox", "runs", "far", "home"][: i % 5 + 1] * (i % 3 + 1))) for i in range(60)]
    right = plain_gains(trained(table(spark, texts), 1), texts, steps=2)
    for r in language_model.score(table(spark, texts)).collect():
        assert math.isclose(r["score"] - r["base_score"], right[r["doc_id"]], rel_tol=1e-3, abs_tol=1e-3)


def test_ordinary_words_are_predicted_from_the_words_before(spark):
    rng = np.random.default_rng(5)
    pairs = lambda: " ".join(f"left{k} right{k}" for k in rng.integers(0, 1000, 200))  # made-up text
    scores = language_model.score(table(spark, [(i, pairs()) for i in range(700)])).where("held_out")
    gain, tokens = scores.selectExpr("sum(score - base_score)", "sum(n_tokens)").first()
    assert gain > tokens
