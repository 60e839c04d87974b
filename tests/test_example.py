"""A small listening log worked out by hand, from text lines to the ratings file."""

from __future__ import annotations

from encore.operators import catalog
from encore.plans import files
from encore.sources.ratings_csv import RATINGS_HEADER, read_ratings_lines, scan_ratings, scan_track_names

# Copies, then user, artist id, artist, track id and track.
PLAYS = [
    (3, "u1", "a1", "Alpha", "t1", "One"), (1, "u1", "", "Bëta", "t2", "Two"), (2, "u1", "a1", "Alpha", "t3", "Yes, No"),
    (1, "u2", "a1", "Alpha", "t1", "One"), (1, "u2", "a1", "Alpha", "t1", "One (live)"), (1, "u2", "a1", "Alpha", "t4", "青い 空"),
    (1, "u3", "a1", "Alpha", "", "Lost"), (1, "u3", "a1", "Alpha", "t5", "青空"), (1, "u3", "a1", "Alpha", "t6", "NA"),
]
EXPECTED = [
    "0,One :by Alpha,3,0,0,5", "1,Two :by Bta,1,0,1,1", '2,"Yes, No :by Alpha",2,0,2,3',
    "3,One (live) :by Alpha,1,1,0,3", "4,One :by Alpha,1,1,0,3", "5,  :by Alpha,1,1,3,3",
]


def test_log_to_ratings_file_and_back(spark, tmp_path):
    lines = ["\t".join((user, "2026-01-01T00:00:00Z", *rest)) for n, user, *rest in PLAYS for _ in range(n)]
    lines += ["u9\tx\ta\tb\tc\td\te", "u9\tx\ta\tb"]
    (tmp_path / "log.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    files.save_ratings(spark, str(tmp_path / "log.tsv"), str(tmp_path / "ratings"))
    written = [line for part in sorted((tmp_path / "ratings").glob("part-*")) for line in part.read_text().splitlines()]
    assert [line for line in written if line != RATINGS_HEADER] == EXPECTED

    more = tmp_path / "more.csv"
    more.write_text("\n".join([RATINGS_HEADER, *EXPECTED, RATINGS_HEADER, "6,Bad :by Alpha,1,1,x,3", "7,New :by Alpha,1,1,9,3.0",
                               "8,Uno :by Alpha,1,2,0,3"]) + "\n")
    raw = read_ratings_lines(spark, str(more))
    ratings, names = scan_ratings(raw), scan_track_names(raw)
    assert (ratings.count(), scan_ratings(raw, drop_comma_labels=True).count(), names.count()) == (7, 6, 8)
    assert {r.row_id for r in catalog.dedupe_ratings(ratings).collect()} == {0, 1, 2, 4, 5, 8}
    label = lambda keep: catalog.track_catalog(ratings, keep).where("track_id = 0").first().song
    assert (label("first"), label("last")) == ("One :by Alpha", "Uno :by Alpha")
