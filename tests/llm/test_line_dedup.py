import random
import re

from encore.llm.line_dedup import drop_repeated_lines, line_dedup_report
from tests.llm.rows import document_rows, document_table


def words_of(text):
    return re.findall(r"[^ \t\n\x0b\f\r]+", text)


def plain_dedup(rows, least=50):
    """The words that stay when every run of ``least`` words that stands at an earlier place is cut, run by run."""
    texts = sorted({(i, t) for i, t in rows if t is not None})
    seen, kept = {}, {}
    for d, key in enumerate(texts):
        words = words_of(key[1])
        gone = set()
        for first in range(len(words) - least + 1):
            origin = seen.setdefault(tuple(words[first:first + least]), (d, first))
            if origin[0] < d or first >= origin[1] + least:
                gone |= set(range(first, first + least))
        kept[key] = [w for n, w in enumerate(words) if n not in gone], bool(gone)
    return kept


def test_equals_brute_force(spark):
    rows = document_rows()
    expected = plain_dedup(rows)
    table = document_table(spark, rows)
    got = drop_repeated_lines(table.withColumnRenamed("text", "body"), text_col="body").collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for row in got:
        if texts[row.doc_id] is None:
            assert row.body is None
        else:
            words, is_cut = expected[row.doc_id, texts[row.doc_id]]
            assert words_of(row.body) == words, row.doc_id
            assert is_cut or row.body == texts[row.doc_id]
        assert (row["hash"], row.words) == ("x", 1)
    assert sum(r.body != texts[r.doc_id] for r in got) > 20


def test_keeps_short_repeats_and_counts_lines(spark):
    long_line = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"a b\n{long_line}\nc"), (2, f"a b\n{long_line}\n\nc"), (3, "a b\nc"), (None, long_line)]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup_report(document_table(spark, rows)).collect()}
    assert got[3] == ("a b\nc", 0)
    assert got[None] == (long_line, 0)
    assert got[1] == ("a b\nc", 1)
    assert got[2] == ("", 4)
    assert line_dedup_report(document_table(spark, [])).count() == 0


def test_finds_passages_inside_and_across_lines(spark):
    rng = random.Random(3)
    words = lambda k: [f"w{rng.randrange(10 ** 6)}" for _ in range(k)]
    passage = words(64)
    whole = " ".join(passage)
    broken = "\n".join(" ".join(passage[k:k + 7]) for k in range(0, 64, 7))
    rows = [(1, f"a b {whole} c d"), (2, f"e f {whole} g h\ni"), (3, f"j\n\n{broken}\n\nk"), (4, f"l {broken}\nm"),
            (5, f"n\n{broken} o"), (6, " ".join(passage[:49]) + " p"), (7, f"q\n  {' '.join(passage[9:59])}")]
    rows += [(100 + i, " ".join(words(i % 90) + passage[i % 14:i % 14 + 50] + words(i % 70))) for i in range(60)]
    got = {r.doc_id: r.text for r in line_dedup_report(document_table(spark, rows)).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 5, 6, 7)] == [
        rows[0][1], "e f g h\ni", "j\n\n\nk", "l\nm", "n\no", rows[5][1], "q"]
    expected = plain_dedup(rows)
    assert all(words_of(got[i]) == expected[i, t][0] for i, t in rows)
