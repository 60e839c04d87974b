"""Small tables that the tests build, odd rows included."""

from __future__ import annotations

import random

WORDS = "the of river stone green walk under seven paper light north window cold bread early".split()


def document_rows(seed: int = 7, n: int = 60) -> list[tuple[int, str | None]]:
    """Invented texts: plain ones, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    line = lambda k: " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(k))
    shared = [line(30), line(24), line(70)]
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        lines = [line(rng.choice((1, 5, 12, 40, 60))) for _ in range(rng.randrange(1, 7))]
        at = rng.randrange(len(lines) + 1)
        if i % 4 == 1:
            lines[at:at] = shared[:2]
        if i % 5 == 2:
            lines[at:at] = [shared[2]]
        rows.append((i, "\n".join(lines)))
    rows += [(n, rows[3][1]), (n + 1, rows[3][1]), (n + 2, rows[4][1] + " end")]
    rows += [(n + 3, None), (n + 4, ""), (n + 5, " \n\t\n"), (n + 6, "\n".join(["again and"] * 120)),
             (n + 7, "word"), (n + 8, line(3000)), (n + 9, "ÉTÉ Größe 東京 tower \U0001f600 x"), (n + 9, "ÉTÉ Größe 東京 tower \U0001f600 x")]
    rng.shuffle(rows)
    return rows


def document_table(spark, rows):
    """A table with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, hash string, words int").repartition(5)
