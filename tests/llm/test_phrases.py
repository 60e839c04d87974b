import hashlib
import random
import re

import pytest

from encore.llm.decontaminate import mark_overlap, overlap_report
from encore.llm.licenses import NAMES, evaluate, license_report, to_postfix
from tests.llm.rows import document_rows, document_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def items_from(rows):
    texts = [t for _, t in sorted(rows, key=str) if t]
    return [(i, " ".join(words_of(t)[2:2 + 7 * (i % 5 + 1)])) for i, t in enumerate(texts[:20])] + [
        (90, None), (91, "..."), (92, "ÉTÉ größe"), (92, "ÉTÉ größe"), (None, "tower")]


@pytest.mark.parametrize("slice_bytes", [1 << 22, 3000])
def test_overlap_equals_brute_force(spark, slice_bytes):
    rows = document_rows()
    items = items_from(rows)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = mark_overlap(document_table(spark, rows), table, slice_bytes=slice_bytes).collect()
    texts = dict(rows)
    for row in got:
        words, hit, found = words_of(texts[row.doc_id]), set(), set()
        for item, text in items:
            of_item = words_of(text)
            size = min(13, len(of_item))
            for k in range(len(of_item) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == of_item[k:k + size]:
                        hit |= set(range(at, at + size))
                        found |= {str(item)} - {"None"}
        assert (row.overlap.n_words, row.overlap.hit_words) == (len(words), sorted(hit))
        assert row.overlap.item_ids == sorted(found)
        places = list(re.finditer(WORD, texts[row.doc_id] or ""))
        begins, ends = ([i for i in sorted(hit) if i + step not in hit] for step in (-1, 1))
        assert [tuple(s) for s in row.overlap.spans] == [
            (places[a].start(), places[b].end(), b - a + 1) for a, b in zip(begins, ends)]
    assert sum(bool(r.overlap.hit_words) for r in got) > 10


def test_overlap_report_digests_and_threshold(spark):
    items = spark.createDataFrame([(2, "one two"), (10, "two three")], "item_id long, text string")
    rows = [(1, "One, two three!"), (2, "one two " + "x " * 38), (3, "one two " + "x " * 39), (4, None)]
    got = {r.doc_id: r for r in overlap_report(document_table(spark, rows), items).collect()}
    assert got[1].items_sha256 == hashlib.sha256(b"10,2").hexdigest() and got[1].n_hit == 3
    assert [got[i].contaminated for i in (1, 2, 3, 4)] == [True, True, False, False]
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in overlap_report(document_table(spark, rows), none).collect()} == {0}


def test_license_places_and_expressions(spark):
    rows = [(1, "MIT-License. the mit license; GNU General Public License"), (2, None), (3, ""),
            (4, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\ncode"),
            (5, "SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0"), (6, "SPDX license identifier: OR OR"),
            (7, "submit license to apache")]
    got = {r.doc_id: r for r in license_report(document_table(spark, rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 6, "gpl,mit")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels) == (0, 0, None, "")
    assert (got[4].labels, got[4].permissive, got[4].base_labels) == ("apache,gpl,mit", True, "")
    assert (got[5].labels, got[5].permissive) == ("gpl", False)
    assert (got[6].labels, got[6].permissive, got[7].n_base) == ("", None, 0)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_expression_ends_where_other_text_begins(spark):
    texts = {"<!-- SPDX-License-Identifier: Apache-2.0 -->": "apache", "SPDX-License-Identifier: MIT This file is": "mit",
             "<!-- SPDX-License-Identifier: MIT-->": "mit", "SPDX-License-Identifier: (MIT OR ISC) (see below)": "isc,mit",
             "SPDX-License-Identifier: GPL-2.0+ OR MIT.": "gpl,mit", "SPDX-License-Identifier: MIT) or": "mit",
             "SPDX-License-Identifier: (MIT or": "", "SPDX-License-Identifier: -- MIT": ""}
    got = license_report(document_table(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(texts.values()))
    assert all((r.score > 0) == bool(r.labels) for r in got)


def test_only_licences_become_labels(spark):
    texts = {"SPDX-License-Identifier: MIT and is free": "mit", "SPDX-License-Identifier: MIT or contact us": "mit",
             "SPDX-License-Identifier: NONE": "", "SPDX-License-Identifier: NOASSERTION": "",
             "Redistribution and use in source and binary forms are permitted. All rights reserved.": "bsd",
             "All rights reserved.": "proprietary", "redistribute it under the terms of the GNU GPL": "gpl",
             "SPDX-License-Identifier: LicenseRef-Own OR GPL-2.0 WITH thanks": "gpl,licenseref-own"}
    got = license_report(document_table(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(texts.values()))
    assert all((r.score > 0) == bool(r.labels) for r in got)


def test_names_equal_brute_force(spark):
    rng = random.Random(5)
    parts = "MIT mit license License apache general public GENERAL , . - x sublicense \n é".split(" ")
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(60)))) for i in range(150)] + [(900, None)]
    for row in license_report(document_table(spark, rows)).collect():
        words = words_of(dict(rows)[row.doc_id])
        places = [(i, label) for phrase, label in NAMES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_expression_precedence():
    assert evaluate(to_postfix("GPL-3.0 AND MIT OR Apache-2.0"))[0]
    assert not evaluate(to_postfix("GPL-3.0 AND (MIT OR Apache-2.0)"))[0]
    assert to_postfix("MIT GPL") is None and to_postfix("(MIT") is None and to_postfix("") is None
