import hashlib
import re

from daybook.llm import licenses, warc
from tests.llm.conftest import ODD, prose, table

# Made-up pages; some hold whole records of another archive, which must not count.
INNER = warc.CLOSE + warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 4\r\n\r\nfake"
PAGES = [
    (1, "p" * 200),
    (2, prose(1, 60)),
    (3, f"before {INNER}{INNER} after"),
    (4, prose(1, 60)),
    (5, None),
    (6, ""),
    (7, "short"),
    (8, "short"),
    (9, prose(1, 60)),
    (10, f"{warc.MAGIC}Content-Length: 9999999\r\n\r\n" * 5 + "é世"),
    (11, "ends\r\n\r\n"),
    (12, f"before {INNER}{INNER} after"),
    (13, prose(13, 9000)),
]


def expected(pages):
    first, rows = {}, []
    for key, html in sorted(pages):
        data = (html or "").encode()
        source = first.setdefault(data, key) if len(data) >= 100 else key
        kind = ("response", None) if source == key else ("revisit", source)
        rows.append((key, len(data), hashlib.sha256(data).hexdigest(), *kind))
    return rows


def test_archive_round_trip(spark):
    pages = table(spark, PAGES, "html", "page_id").selectExpr("*", "concat('http://a.b/ü ', page_id) as url")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (before, "4096"):  # small splits cut files inside records
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            path = warc.write(pages.coalesce(1))
            assert sorted(map(tuple, warc.read(spark, path).collect())) == expected(PAGES)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archive_of_nothing(spark):
    pages = table(spark, [], "html", "page_id").selectExpr("*", "'' as url")
    assert warc.read(spark, warc.write(pages)).count() == 0


def test_license_places_and_labels(spark):
    texts = [
        *ODD,
        (20, "Released under the MIT License. mit license MIT-License!"),
        (21, "the GNU Lesser General\n * Public License, version 2.1"),
        (22, "Licensed under the Apache License, Version 2.0 (the License)"),
        (23, "SPDX-License-Identifier: BSD-3-Clause"),
        (24, "permitlicense apache licenses générale mit"),
        (25, ("MIT license " + prose(3, 5) + " ") * 40),
    ]
    rows = {r["doc_id"]: r for r in licenses.scan(table(spark, texts)).collect()}
    for key, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for phrase, label in licenses.BASE.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        r = rows[key]
        places = sorted(k for k, _ in at)
        assert (r["n_words"], r["n_base"]) == (len(words), len(at))
        assert (r["first_word"], r["last_word"]) == ((places[0], places[-1]) if at else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert rows[21]["labels"] == "gpl,lgpl-2.1"  # the base phrase stays, the rule for it is covered
    assert [f["label"] for f in rows[21]["findings"]] == ["lgpl-2.1"]
    assert rows[22]["labels"] == "apache,apache-2.0"
    assert rows[23]["labels"] == "bsd-3-clause"
    assert licenses.scan(table(spark, [])).count() == 0


def test_long_names_of_holders(spark):
    holder = "the University of California, Lawrence Berkeley National Laboratory, U.S. Dept. of Energy"
    text = f"Neither the name of {holder} nor the names of its contributors may be used"
    assert licenses.scan(table(spark, [(1, text)])).first()["labels"] == "bsd-3-clause"


def test_every_rule_needs_its_keyword():
    known = licenses.rules()
    assert len(known) > 300
    for rule in known:
        assert rule["keyword"] in re.sub(r"\(\?:|[()]", "", rule["pattern"])


def test_few_rules_run_on_a_text_that_names_one_license():
    text = " released under the terms of the mit license by its authors "
    able = [rule["label"] for rule in licenses.rules() if all(word in text for word in rule["words"])]
    assert "mit" in able and len(able) < 10


def test_repeated_page_ids_keep_every_payload(spark):
    text = {c: c * 150 for c in "abc"}
    rows = [(1, text["a"]), (2, text["a"]), (2, text["b"]), (2, text["b"]), (3, text["b"]), (3, text["c"])]
    pages = spark.createDataFrame([(i, None, t) for i, t in rows], "page_id long, url string, html string")
    found = warc.read(spark, warc.write(pages)).collect()
    sha = {hashlib.sha256(t.encode()).hexdigest(): c for c, t in text.items()}
    assert sorted((r["page_id"], sha[r["payload_digest"]], r["record_type"], r["refers_to"] or 0) for r in found) == [
        (1, "a", "response", 0),
        (2, "a", "revisit", 1),
        (2, "b", "response", 0),
        (2, "b", "response", 0),
        (3, "b", "revisit", 2),
        (3, "c", "response", 0),
    ]
