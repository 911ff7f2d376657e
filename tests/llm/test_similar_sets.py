import random

import pytest

from daybook.llm import components, similar_sets
from tests.llm.conftest import ODD, prose, table


def brute_force(texts, size, percent):
    """Component and links of every row, comparing all pairs."""
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    links = [0] * len(texts)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    smallest = {}
    for i, (key, _) in enumerate(texts):
        smallest[find(i)] = min(smallest.get(find(i), key), key)
    return sorted((texts[i][0], len(sets[i]), smallest[find(i)], links[i]) for i in range(len(texts)))


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_same_as_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(similar_sets, "GROUP", 8)  # small groups, so that links cross them
    base = prose(1, 150)
    texts = [(i, edited(base, i, i % 6)) for i in range(60)]  # one large group of near copies
    texts += [(100 + i, prose(100 + i, 60) + " " + prose(7, 40)) for i in range(30)]  # a shared passage
    texts += [(200 + i, edited(prose(i // 3, 9), i, i % 2)) for i in range(30)]
    texts += [(300 + i, base.upper()) for i in range(5)] + [(310, "a b"), (311, "A  b"), (312, "b a"), (313, "")]
    random.Random(1).shuffle(texts)
    got = similar_sets.join(table(spark, texts), size, percent).collect()
    assert sorted(tuple(r) for r in got) == brute_force(texts, size, percent)


def test_odd_rows(spark, odd):
    rows = similar_sets.join(odd).collect()
    assert len(rows) == len(ODD)
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {(k, k) for k, _ in ODD}
    assert similar_sets.join(table(spark, [])).count() == 0
    texts = [(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(2, 50)), (None, prose(1, 50))]
    kept = similar_sets.keep_one(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3]


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (103, 101), (7, 7)]
    random.Random(2).shuffle(chain)
    rows = components.connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r["label"], r["component"]) for r in rows} == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 103)}
    assert len(rows) == 44
