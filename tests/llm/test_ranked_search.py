import math
import re
from collections import Counter

import pytest

from encore.llm.ranked_search import search_documents, share_sums
from tests.llm.rows import document_rows, document_table

ITEMS = [(1, "the river stone3 stone4 of of"), (2, "THE River stone3 stone4 paper7 paper8"), (3, None), (4, " !"), (5, "nowhere else"),
         (6, "größe 東京 tower"), (7, "word"), (1, "again"), (2, "THE River stone3 stone4 paper7 paper8"), (None, "green5 green6"),
         *((i, " ".join(f"{w}{n}" for w in ("light", "north", "cold") for n in range(i % 7, i % 7 + 9))) for i in range(10, 24))]


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plainly_ranked(docs, items, best):
    counted = [(i, len(w), Counter(w)) for i, text in docs if (w := words(text))]
    n, total = len(counted), sum(size for _, size, _ in counted)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words(text))
    for item, own in terms.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for *_, c in counted) + 1))) for t in own}
        scores = []
        for doc, size, tf in counted:
            m = 100 - 90 + 90 * size * n // total
            scores.append((-sum(weight[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in own), doc is None, doc))
        yield from ((item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:best]) if score)


@pytest.mark.parametrize("item_terms, best, cells", [(100_000, 10, 1 << 22), (20, 3, 100)])
def test_ranks_equal_plain_scores(spark, monkeypatch, item_terms, best, cells):
    monkeypatch.setattr("encore.llm.ranked_search._CELLS", cells)
    docs = document_rows() + [(None, "the river stone3"), (None, "the river stone3"), (3, "green5")]
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, rank int")
    got = search_documents(document_table(spark, docs), items, best, item_terms).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plainly_ranked(docs, ITEMS, best), key=str)


def test_empty_tables_give_no_rows(spark):
    items = spark.createDataFrame([("x", "the river")], "item_id string, text string")
    assert search_documents(document_table(spark, []), items).count() == 0
    assert search_documents(document_table(spark, document_rows()), items.limit(0)).count() == 0
    assert {r.item_id for r in search_documents(document_table(spark, document_rows()), items).collect()} <= {"x"}


def test_shared_sums_hold_each_term_once():
    items = [{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 5}, {6}, set(), {2, 3, 0, 1}]
    sums, parts = share_sums(items, 7)
    held = lambda part: [part] if part < 7 else held(sums[part - 7][0]) + held(sums[part - 7][1])
    assert [sorted(t for part in own for t in held(part)) for own in parts] == [sorted(own) for own in items]
    assert len(sums) + sum(len(own) - 1 for own in parts if own) < sum(len(own) - 1 for own in items if own)
