import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook.llm import collocations, divergence, toxicity
from tests.llm.conftest import ODD, prose, table

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def rows_of_few_words(count, seed=1):
    """Made-up texts of few words, so that phrases and terms repeat; languages and sources may be null."""
    rng = random.Random(seed)
    words = ["red", "Fox", "runs", "home", "über", "世界", "x,y", "far", "end."]
    draw = lambda: rng.choice([" ", "  ", "\t", " ", "\n"]).join(rng.choices(words, [9, 8, 7, 5, 4, 3, 2, 1, 1], k=rng.randint(0, 40)))
    rows = [(i, draw(), rng.choice(["aa", "aa", "bb", None]), rng.choice(["s1", "s2", "s3", None])) for i in range(count)]
    return rows + rows[:3] + [(None, "red fox", "aa", "s9"), (7, None, "cc", "s1"), (8, "...", "cc", "s2"), (9, "", None, None)]


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, lang string, source string, rank string, n int")


def plain_phrases(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(ASCII_LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        able = {g: a for g, a in f.items() if a >= least and len(g) > 1}
        held = {g[i : i + k] for g, a in able.items() for k in range(2, len(g)) for i in range(len(g) - k + 1) if 100 * a >= 80 * f[g[i : i + k]]}
        ranked = []
        for g in able.keys() - held:
            score, k = min((2000000 * able[g] // (f[g[:k]] + f[g[k:]]), k) for k in range(1, len(g)))
            ranked.append((-score, -able[g], " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        result += [(lang, i, g.decode(), -a, l, r, total[lang], -s) for i, (s, a, g, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize(("least", "most"), [(2, 50), (30, 2000)])
def test_phrases_match_a_plain_count(spark, least, most):
    rows = rows_of_few_words(300)
    got = collocations.mine(documents(spark, rows), least=least, most=most).collect()
    assert sorted(tuple(r) for r in got) == plain_phrases(rows, least, most)
    assert got


def test_phrases_of_odd_tables(spark):
    assert collocations.mine(documents(spark, [])).count() == 0
    assert collocations.mine(documents(spark, [(1, None, None, None), (2, " \t. ", "aa", "s")])).count() == 0
    # A text beyond one slice, one word only: every run of two to four is the same word again.
    got = collocations.mine(documents(spark, [(1, "same " * 400_000, "aa", "s")])).collect()
    assert [(r["phrase"], r["a"], r["l"]) for r in got] == [("same same same same", 399_997, 400_000)]


def test_a_frequent_run_is_sought_in_one_text(spark):
    texts = spark.range(400).repartition(8).selectExpr("concat('red fox runs home ', id) as text", "'aa' as lang", "id as row")
    found = collocations._frequent(texts, 30, (0, 1, 2), 1).collect()
    assert sorted(r["n"] for r in found) == [400] * 7 + [2000]  # four words, three pairs, and all words
    assert {r["row"] for r in found} == {0}


def test_runs_that_share_a_fingerprint_count_apart():
    keys, others = np.array([7, 5, 7, 7], np.uint64), np.array([2, 2, 4, 2], np.uint32)
    merged = collocations._merge(keys, others, np.array([1, 1, 1, 3], np.uint32), np.array([9, 6, 3, 8], np.uint32))
    assert [c.tolist() for c in merged] == [[5, 7, 7], [2, 2, 4], [1, 4, 1], [6, 8, 3]]


def test_counts_beyond_64_bits_of_products():
    count, total = np.array([0, 3 * 10**12, 7 * 10**12 - 1]), np.int64(7 * 10**12)
    assert divergence._chance(count, total).tolist() == [1 + 10**9 * (c + 1) // int(total) for c in count.tolist()]


def plain_divergence(rows, most):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    price = lambda p, q: (p - q) ** 2 // q
    result = []
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def chances(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own, whole = {s: chances(c) for s, c in sources.items()}, chances(sum(sources.values(), Counter()))
        for s, p in own.items():
            pairs = [(-sum(price(p[t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-price(p[t], whole[t]), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize(("block", "most"), [(1 << 17, 200), (4, 2)])
def test_divergence_matches_plain_sums(spark, monkeypatch, block, most):
    monkeypatch.setattr(divergence, "COUNTS", block)
    rows = rows_of_few_words(80) + [(i, prose(i % 7, 30), "dd", f"s{i % 5}") for i in range(40)]
    got = divergence.audit(documents(spark, rows), most=most).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(tuple(r) for r in got) == plain_divergence(rows, most)
    assert divergence.audit(documents(spark, [])).count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up insults in every third text, never alone in a sentence.
    def text(i):
        parts = [prose(1000 * i + k, 12) for k in range(8)]
        if i % 3 == 0:
            parts[i % 8] += f" {['grobian', 'lumpkin'][i % 2]}{['', 's', 'ish'][i % 3 % 3]} " + prose(i, 3)
        return ". ".join(parts)

    texts = [(i, text(i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.detect(table(spark, texts), labels).collect()
    unseen = [r for r in found if r["held_out"]]
    assert len(found) == 400 and 40 < len(unseen) < 120
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in unseen) >= 0.95 * len(unseen)
    for r in unseen:
        if r["predicted"] and r["doc_id"] % 3 == 0:
            assert any("grobian" in s or "lumpkin" in s for s in r["offending"])


def test_noisy_or_of_sentences():
    import pyarrow as pa

    from daybook.llm import words as W

    bags = toxicity._Bags(W.strings(pa.array(["a b. c! d", None, "e"])), 0, 3)
    chance = np.array([0.5, 0.2, 0.1, 0.3])
    assert bags.score(np.log(chance / (1 - chance))).tolist() == pytest.approx([1 - 0.5 * 0.8 * 0.9, 0, 0.3])


def test_toxicity_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(6, 1), (4, 0), (5, 0)], "doc_id long, toxic int")
    found = toxicity.detect(odd, labels).collect()
    assert len(found) == len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in found if r["doc_id"] in (1, 2, 3)} == {0.0}
    assert not any(r["predicted"] for r in toxicity.detect(odd, labels.limit(0)).collect())
    assert toxicity.detect(table(spark, []), labels).count() == 0
