import gzip
import hashlib
import io

import pytest

from encore.llm.warc import archive_report, mark_revisits, read_archives, read_members, write_archives

LONG = "<p>page</p>" * 20


def page_rows():
    rows = [(i, f"http://a.example/{i}", LONG + "é" * (i % 7)) for i in range(60)]
    return rows + [(100, None, None), (101, "x y\r\nz: 1", ""), (102, "u", "short"), (103, "u", "short"),
                   (104, "u", "WARC/1.1\r\n\r\n" + LONG), (104, "u", "WARC/1.1\r\n\r\n" + LONG), (105, "u", LONG * 9000)]


def page_table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string").repartition(3)


def test_records_come_back_with_shared_payloads(spark):
    rows, first = page_rows(), {}
    for i, _, html in rows:
        first[html] = min(i, first.get(html, i))
    got = archive_report(page_table(spark, rows)).collect()
    key = lambda r: (r[0], r[1])
    expected = []
    for i, _, html in rows:
        raw = (html or "").encode()
        origin = first[html] if len(raw) >= 100 and first[html] != i else None
        expected.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "response" if origin is None else "revisit", origin))
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(expected, key=key)
    assert archive_report(page_table(spark, [])).count() == 0


@pytest.mark.parametrize("range_bytes", [57, 700, 1 << 20])
def test_every_range_size_reads_each_record_once(spark, range_bytes, tmp_path):
    pages = page_table(spark, page_rows()[:30]).selectExpr("page_id", "url target_uri", "cast(html as binary) payload")
    records = mark_revisits(pages, "page_id", "payload").withColumnRenamed("page_id", "record_id")
    files = write_archives(records, str(tmp_path), file_bytes=900)
    assert files.count() > 3
    got = read_archives(files, range_bytes).collect()
    assert sorted(int(r.record_id) for r in got) == list(range(30))
    # Any reader of gzip files can unpack an archive.
    with gzip.open(files.first().path) as archive:
        assert archive.read().startswith(b"WARC/1.1\r\n")


def test_magic_inside_data_is_no_record_and_a_cut_file_raises():
    members = [gzip.compress(b"WARC/1.1\r\nn: %d\r\n\r\n" % i + b"\x1f\x8b\x08abc" * 50, 0) for i in range(5)]
    data = b"".join(members)
    found = [r for start in range(0, len(data), 37) for r in read_members(io.BytesIO(data), start, start + 37)]
    assert found == [gzip.decompress(m) for m in members]
    with pytest.raises(EOFError):
        list(read_members(io.BytesIO(data[:-20]), 0, len(data)))
