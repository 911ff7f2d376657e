import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import importance_resampling, quality_rules
from daybook.llm import words as W
from tests.conftest import data_dir
from tests.llm.conftest import ODD, prose, table


def measures(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures(spark):
    texts = [*ODD, (30, "a b c\na b c\n\n\nx a b c"), (31, "## | a\n## | a\nb"), (32, prose(3, 80) + "\n" + prose(3, 80))]
    rows = quality_rules.judge(table(spark, texts)).collect()
    got = Counter((r["doc_id"], *(r[m] for m in quality_rules.MEASURES), r["base_failed"]) for r in rows)
    expected = Counter()
    for key, text in texts:
        m = measures(text)
        expected[(key, *m, m[0] < 50 or 100 * m[4] > 50 * m[0])] += 1
    assert got == expected


def test_rules_keep_the_same_in_any_order(spark):
    # Made-up junk: symbols behind every word, capitals, repeated lines.
    texts = [
        (1, prose(1, 100)),
        (2, prose(2, 100).replace(" ", "*** ")),
        (3, prose(3, 100).upper()),
        (4, "\n".join([prose(4, 9), prose(5, 60)] + [prose(4, 9)[:20]] * 12)),
        (5, prose(5, 100).replace(" ", "!! ")),
    ]
    frame = table(spark, texts)
    names = list(quality_rules.RULES)
    for order in (names, names[::-1], quality_rules.order_rules(frame)):
        kept = {r["doc_id"] for r in quality_rules.judge(frame, order=order).where("kept").collect()}
        assert sorted(order) == sorted(names) and kept == {1}
    good = quality_rules.keep_good(frame)
    assert good.columns == frame.columns and [r["doc_id"] for r in good.collect()] == [1]


def test_resampling_tells_junk_from_good_documents(spark):
    tables = data_dir("sf0.01")
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    learned = labels.where("doc_id % 2 = 0")
    rows = importance_resampling.resample(documents, learned).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = lambda quality: [r["kept"] for r in rows if r["quality"] == quality]
    assert sum(kept(1)) >= 0.97 * len(kept(1))
    assert sum(kept(0)) <= 0.15 * len(kept(0))


def buckets(text):
    """Bucket of every word, mark run and adjacent pair, each hashed by itself."""

    def bucket(*parts):
        words = W.split(W.strings(pa.array([" ".join(parts)])), 0, 1, classes=W.WORD_OR_MARK)
        value = words.hash[0] if len(parts) == 1 else W.windows(words, 2)[0][0]
        return int(value) % importance_resampling.BUCKETS

    word = "0-9A-Za-z\x80-\U0010ffff"
    found = re.findall(f"[{word}]+|[^{word}\x20\x09-\x0d]+", text or "")
    return [bucket(w) for w in found] + [bucket(a, b) for a, b in zip(found, found[1:])]


def test_ratios_are_those_of_plain_counts(spark):
    texts = [*(t for t in ODD if t[0] not in (5, 6)), (10, "so, it is -- so!"), *((20 + k, prose(k, 40)) for k in range(8))]
    good = {4, 10, 21, 25}
    labels = spark.createDataFrame([(k, 1, 0) for k in good] + [(22, 0, 0), (23, 1, 1)], "doc_id long, quality int, toxic int")
    raw, aimed = Counter(range(importance_resampling.BUCKETS)), Counter()
    for key, text in texts:
        raw.update(buckets(text))
        aimed.update(buckets(text) if key in good else [])
    total, prior = raw.total(), 10 * importance_resampling.BUCKETS
    share = {b: n / total for b, n in raw.items()}
    ratio = lambda b: math.log((aimed[b] + prior * share[b]) / (aimed.total() + prior) / share[b])
    order = lambda r: (r[0] is None, r[0] or 0)
    expected = sorted(((key, len(buckets(text)), sum(map(ratio, buckets(text)))) for key, text in texts), key=order)
    rows = sorted(importance_resampling.resample(table(spark, texts), labels).collect(), key=order)
    assert [tuple(r)[:2] for r in rows] == [e[:2] for e in expected]
    assert [r["log_ratio"] for r in rows] == pytest.approx([e[2] for e in expected], abs=1e-9)


def test_documents_are_drawn_in_proportion_to_their_weights():
    shares, ids = np.array([0.5, 0.3, 0.15, 0.05]), pa.array([3, 8, 12, 40])
    first = [int(np.argmax(np.log(shares) + importance_resampling._noise(ids, seed))) for seed in range(20_000)]
    assert np.bincount(first, minlength=4) / len(first) == pytest.approx(shares, abs=0.015)


def test_small_targets_tell_as_many_buckets_apart(spark):
    documents = table(spark, [(i, prose(i, 300)) for i in range(20)])
    weights = importance_resampling.fit(documents, spark.createDataFrame([(3,)], "doc_id long"))
    assert len(set(weights[: importance_resampling.BUCKETS // 2]) - set(weights[importance_resampling.BUCKETS // 2 :])) > 10


def test_resampling_odd_rows(spark, odd):
    labels = spark.createDataFrame([(6, 1, 0), (None, 1, 0), (4, None, None)], "doc_id long, quality int, toxic int")
    assert importance_resampling.resample(odd, labels).count() == len(ODD)
    kept = importance_resampling.keep_drawn(odd, labels)
    assert kept.columns == odd.columns and kept.count() <= len(ODD)
    assert importance_resampling.resample(odd, labels.limit(0)).where("kept").count() == len(ODD)
    assert importance_resampling.resample(table(spark, []), labels).count() == 0
    assert quality_rules.judge(table(spark, [])).count() == 0


def test_nth_largest(spark):
    values = [5, -3, 2**62, -(2**63) + 1, 0, 5, 70_000, -70_000]
    ranks = spark.createDataFrame([(v,) for v in values], "rank long")
    for n, value in enumerate(sorted(values, reverse=True), 1):
        assert importance_resampling.nth_largest(ranks, n) == value
    assert importance_resampling.nth_largest(ranks, len(values) + 1) is None
