"""Find licences in texts with ordered signature rules, in Spark expressions only.

A rule is a regular expression over a text's words, with a label and a priority. Texts
without any rule's keyword are passed over, and a rule runs only on texts that hold all
its fixed words. Where findings overlap, one that lies inside a finding of higher
priority is dropped, so that "GNU Lesser General Public License" is not also reported as
the general one.

Rules match texts reduced to lower-case words with one space between them, so line
ends, quotes and comment signs inside a notice do not matter.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licences by label: the name, the SPDX identifier, and further wordings, all as
# patterns over lower-case words. More exact licences stand before wider ones.
LICENSES: dict[str, tuple[str, str, str]] = {
    "agpl-3.0": ("(?:gnu )?affero general public license(?: version| v)? 3", "agpl 3 0(?: only| or later)?", "gnu agpl ?v?3"),
    "agpl": ("(?:gnu )?affero general public license", "agpl", "gnu agpl"),
    "lgpl-2.1": ("(?:gnu )?lesser general public license(?: version| v)? 2 1", "lgpl 2 1(?: only| or later)?", "gnu lgpl v?2 1"),
    "lgpl-3.0": ("(?:gnu )?lesser general public license(?: version| v)? 3", "lgpl 3 0(?: only| or later)?", "gnu lgpl v?3"),
    "lgpl": ("(?:gnu )?(?:lesser|library) general public license", "lgpl", "gnu lgpl"),
    "gfdl": ("(?:gnu )?free documentation license", "gfdl 1 [123](?: only| or later)?", "gnu fdl"),
    "gpl-2.0": ("(?:gnu )?general public license(?: version| v)? 2", "gpl 2 0(?: only| or later)?", "gnu gpl ?v?2"),
    "gpl-3.0": ("(?:gnu )?general public license(?: version| v)? 3", "gpl 3 0(?: only| or later)?", "gnu gpl ?v?3"),
    "gpl": ("(?:gnu )?general public license", "gpl", "gnu gpl"),
    "apache-1.1": ("apache (?:software )?license(?: version| v)? 1 1", "apache 1 1", "apache license 1 1"),
    "apache-2.0": ("apache (?:software )?license(?: version| v)? 2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    "apache": ("apache (?:software )?license", "apache", "apache org licenses"),
    "mit-0": ("mit no attribution(?: license)?", "mit 0", "mit zero"),
    "mit": ("(?:the )?mit license", "mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    "bsd-2-clause": ("(?:simplified|2 clause|two clause) bsd license", "bsd 2 clause", "bsd 2 clause(?: license)?"),
    "bsd-3-clause": ("(?:new|revised|modified|3 clause|three clause) bsd license", "bsd 3 clause", "neither the name of (?:[^ ]+ ){1,60}?nor the names of its contributors"),
    "bsd-4-clause": ("(?:original|4 clause|four clause) bsd license", "bsd 4 clause", "all advertising materials mentioning features or use of this software"),
    "bsd": ("bsd(?: style)? license", "bsd", "redistribution and use in source and binary forms"),
    "mpl-1.1": ("mozilla public license(?: version| v)? 1 1", "mpl 1 1", "mozilla org mpl mpl 1 1"),
    "mpl-2.0": ("mozilla public license(?: version| v)? 2(?: 0)?", "mpl 2 0", "mozilla org mpl 2 0"),
    "mpl": ("mozilla public license", "mpl", "mozilla org mpl"),
    "epl-1.0": ("eclipse public license(?: version| v)? 1(?: 0)?", "epl 1 0", "eclipse org legal epl v10"),
    "epl-2.0": ("eclipse public license(?: version| v)? 2(?: 0)?", "epl 2 0", "eclipse org legal epl 2 0"),
    "epl": ("eclipse public license", "epl", "eclipse org legal epl"),
    "edl": ("eclipse distribution license", "edl 1 0", "eclipse org org documents edl"),
    "cddl": ("common development and distribution license", "cddl 1 [01]", "cddl"),
    "cpl": ("common public license", "cpl 1 0", "ibm public license"),
    "eupl": ("european union public licen[cs]e", "eupl 1 [012]", "eupl v? ?1 [012]"),
    "cecill": ("cecill(?: [bc])? licen[cs]e", "cecill(?: [bc])? 2 [01]", "cecill info licences"),
    "isc": ("isc license", "isc", "permission to use copy modify and or distribute this software for any purpose"),
    "zlib": ("zlib(?: libpng)? license", "zlib", "this software is provided as is without any express or implied warranty"),
    "libpng": ("(?:png reference library|libpng) license", "libpng 2 0", "libpng license"),
    "unlicense": ("the unlicense", "unlicense", "free and unencumbered software released into the public domain"),
    "wtfpl": ("do what the fuck you want to public license", "wtfpl", "wtfpl license"),
    "0bsd": ("(?:zero clause|0 clause) bsd license", "0bsd", "bsd zero clause license"),
    "boost": ("boost software license", "bsl 1 0", "boost org license 1 0"),
    "artistic-2.0": ("artistic license(?: version)? 2 0", "artistic 2 0", "perlfoundation org artistic license 2 0"),
    "artistic": ("artistic license", "artistic 1 0(?: perl)?", "perl artistic license"),
    "python": ("python software foundation license", "psf 2 0", "psf license agreement"),
    "php": ("php license", "php 3 01?", "php net license"),
    "ruby": ("ruby license", "ruby", "ruby s license"),
    "openssl": ("openssl license", "openssl", "openssl project for use in the openssl toolkit"),
    "postgresql": ("postgresql licen[cs]e", "postgresql", "postgresql license"),
    "x11": ("x11 license", "x11", "x consortium license"),
    "ncsa": ("university of illinois ncsa open source license", "ncsa", "ncsa open source license"),
    "w3c": ("w3c software(?: notice and| and document)? license", "w3c", "w3c software license"),
    "unicode": ("unicode(?: data files and software)? license", "unicode dfs 201[56]", "unicode license v3"),
    "ms-pl": ("microsoft public license", "ms pl", "ms pl license"),
    "ms-rl": ("microsoft reciprocal license", "ms rl", "ms rl license"),
    "osl": ("open software license", "osl 3 0", "osl license"),
    "afl": ("academic free license", "afl 3 0", "afl license"),
    "qpl": ("q public license", "qpl 1 0", "qt public license"),
    "vim": ("vim license", "vim", "vim charityware license"),
    "ofl": ("sil open font license", "ofl 1 1", "scripts sil org ofl"),
    "odbl": ("open database license", "odbl 1 0", "opendatacommons org licenses odbl"),
    "odc-by": ("open data commons attribution license", "odc by 1 0", "opendatacommons org licenses by"),
    "pddl": ("public domain dedication and license", "pddl 1 0", "opendatacommons org licenses pddl"),
    "cc0": ("creative commons zero(?: license)?", "cc0 1 0", "creativecommons org publicdomain zero"),
    "cc-by-nc-nd": ("creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd [1234] [05]", "creativecommons org licenses by nc nd"),
    "cc-by-nc-sa": ("creative commons attribution non ?commercial share ?alike", "cc by nc sa [1234] [05]", "creativecommons org licenses by nc sa"),
    "cc-by-nc": ("creative commons attribution non ?commercial", "cc by nc [1234] [05]", "creativecommons org licenses by nc"),
    "cc-by-nd": ("creative commons attribution no ?deriv(?:ative)?s", "cc by nd [1234] [05]", "creativecommons org licenses by nd"),
    "cc-by-sa": ("creative commons attribution share ?alike", "cc by sa [1234] [05]", "creativecommons org licenses by sa"),
    "cc-by": ("creative commons attribution", "cc by [1234] [05]", "creativecommons org licenses by"),
    "elastic": ("elastic license(?: 2 0)?", "elastic 2 0", "elastic co licensing elastic license"),
    "sspl": ("server side public license", "sspl 1 0", "mongodb com licensing server side public license"),
    "busl": ("business source license", "busl 1 1", "mariadb com bsl11"),
    "proprietary": ("proprietary license", "licenseref proprietary", "all rights reserved unauthorized copying"),
}

# Ways a licence is stated: the pattern around name {0}, identifier {1} or wording {2},
# and how sure the finding is. Surer forms have priority.
FORMS = (
    ("spdx license identifier {1}", 1.0),
    ("(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?{0}", 0.95),
    ("{2}", 0.85),
    ("{0}", 0.8),
    ("licen[cs]ed? (?:under )?(?:the )?{1}(?: license)?", 0.6),
)

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of lower-cased text
_RULE = "array<struct<label: string, words: array<string>, pattern: string, priority: int, score: double>>"


def _literals(pattern: str) -> set[str]:
    """Letters and digits that stand in a row in every match."""
    while (inner := re.sub(r"\([^()]*\)\??", " ", pattern)) != pattern:
        pattern = inner
    pattern = re.sub(r"\[[^]]*\]\??|\.?\{[^}]*\}\??|\w\?", " ", pattern)
    return set(re.findall(r"[a-z0-9]+", pattern))


def _keywords(words: list[str]) -> set[str]:
    """Those of a rule's words that may gate it: short ones are common in any text."""
    return {w for w in words if len(w) > 4} or {w for w in words if len(w) > 2}


def rules() -> list[dict]:
    """All rules in order of priority, each with the words it needs and the keyword among them.

    Keywords are chosen so that few of them cover all rules: each time the one that
    most of the rules still without a keyword need.
    """
    found = []
    for form, score in FORMS:
        for label, wordings in LICENSES.items():
            pattern = form.format(*wordings)
            words = sorted(_literals(pattern), key=lambda w: (-len(w), w))
            found.append({"label": label, "words": words, "pattern": pattern, "priority": len(found), "score": score})
    left = {r["priority"]: _keywords(r["words"]) for r in found}
    while left:
        counts = Counter(w for words in left.values() for w in words)
        keyword = max(counts, key=lambda w: (counts[w], len(w), w))
        for k in [k for k, words in left.items() if keyword in words]:
            found[k]["keyword"] = keyword
            del left[k]
    return found


def _words(text: Column) -> Column:
    """Number of spaces, which is the number of words behind one."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(text: Column, rule: Column) -> Column:
    """Every place where a rule matches, as first word and the word behind the last."""
    pieces = F.split(text, F.concat(F.lit(" (?="), rule["pattern"], F.lit(" )")))
    matches = F.regexp_extract_all(text, F.concat(F.lit(" (?=("), rule["pattern"], F.lit(") )")), F.lit(1))
    starts = F.aggregate(
        F.slice(pieces, 1, F.size(matches)),
        F.struct(F.lit(-1).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda sums, piece: F.struct(
            (sums["at"] + _words(piece) + 1).alias("at"), F.array_append(sums["starts"], sums["at"] + _words(piece) + 1).alias("starts")
        ),
        lambda sums: sums["starts"],
    )
    return F.zip_with(
        starts,
        matches,
        lambda start, match: F.struct(
            rule["label"].alias("label"),
            rule["priority"].alias("priority"),
            rule["score"].alias("score"),
            start.alias("start"),
            (start + _words(match) + 1).alias("end"),
        ),
    )


def _inside(found: Column, finding: Column) -> Column:
    """Whether another finding covers this one: of higher priority, or longer by the same rule."""
    longer = lambda other: other["end"] - other["start"] > finding["end"] - finding["start"]
    covers = lambda other: (other["start"] <= finding["start"]) & (other["end"] >= finding["end"])
    above = lambda other: (other["priority"] < finding["priority"]) | ((other["priority"] == finding["priority"]) & longer(other))
    return F.exists(found, lambda other: above(other) & covers(other))


def _scan(text: Column, table: Column) -> Column:
    """Findings in a text of lower-case words, each with a space on both sides."""
    base = F.split(text, F.lit(f" (?=(?:{'|'.join(BASE)}) )"))
    active = F.filter(table, lambda rule: F.forall(rule["words"], lambda word: F.contains(text, word)))
    found = F.flatten(F.transform(active, lambda rule: _places(text, rule)))
    # Binding each step to a name by an array of one element computes it once.
    kept = F.flatten(F.transform(F.array(found), lambda all_found: F.filter(all_found, lambda one: ~_inside(all_found, one))))
    labels = [F.when(F.contains(text, F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in BASE.items()]
    return F.flatten(
        F.transform(
            F.array(base),
            lambda pieces: F.transform(
                F.array(kept),
                lambda findings: F.struct(
                    (F.size(pieces) - 1).cast("long").alias("n_base"),
                    _words(F.element_at(pieces, 1)).cast("long").alias("first_word"),
                    (_words(text) - 1 - _words(F.element_at(pieces, -1))).cast("long").alias("last_word"),
                    F.array_compact(F.array(*labels)).alias("base_labels"),
                    findings.alias("findings"),
                ),
            ),
        )
    )[0]


def scan(documents: DataFrame) -> DataFrame:
    """One row per document with the licences it names.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a base phrase), ``first_word``
    and ``last_word`` (its smallest and largest word index, else null), ``base_labels``
    and ``labels`` (distinct, sorted, comma-joined; empty if there are none), ``score``
    (of the surest finding, 0 without one) and ``findings``. Null texts count as empty;
    repeated rows are scanned each; other columns are ignored.
    """
    known = rules()
    table = F.from_json(F.lit(json.dumps(known)), _RULE)
    keywords = {r["keyword"] for r in known}
    # A keyword that holds another one is found with it.
    gate = reduce(or_, (F.contains("words", F.lit(k)) for k in sorted(keywords) if not any(o in k for o in keywords - {k})))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowered = F.regexp_replace(F.translate(text, capitals, capitals.lower()), NOT_WORD, " ")
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.trim(lowered).alias("words"))
    plain = F.concat(F.lit(" "), F.col("words"), F.lit(" "))
    scanned = own.select(
        "doc_id",
        F.when(F.col("words") == "", 0).otherwise(_words(F.col("words")) + 1).cast("long").alias("n_words"),
        F.when(gate, F.transform(F.array(plain), lambda text: _scan(text, table))[0]).alias("found"),
    )
    some = F.coalesce(F.col("found.n_base"), F.lit(0)) > 0
    labels = F.concat(F.col("found.base_labels"), F.transform("found.findings", lambda f: f["label"]))
    joined = lambda names: F.coalesce(F.array_join(F.array_sort(F.array_distinct(names)), ","), F.lit(""))
    return scanned.select(
        "doc_id",
        "n_words",
        F.coalesce(F.col("found.n_base"), F.lit(0)).cast("long").alias("n_base"),
        F.when(some, F.col("found.first_word")).alias("first_word"),
        F.when(some, F.col("found.last_word")).alias("last_word"),
        joined(F.col("found.base_labels")).alias("base_labels"),
        joined(labels).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.findings", lambda f: f["score"])), F.when(some, 0.5), F.lit(0.0)).alias("score"),
        F.coalesce("found.findings", F.array()).alias("findings"),
    )
