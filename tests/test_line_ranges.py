import gzip
import io
import random

import pytest

from encore.plans import files, preparation
from encore.sources import line_ranges
from encore.sources.line_ranges import lines_between, read_numbered_lines


def plain_lines(data):
    """Lines as Python's universal newlines see them."""
    return [line.rstrip("\n") for line in io.TextIOWrapper(io.BytesIO(data), "utf-8-sig", newline=None)]


@pytest.mark.parametrize("chunk", [1, 3, 1 << 20])
def test_every_line_belongs_to_one_range(monkeypatch, chunk):
    monkeypatch.setattr(line_ranges, "_CHUNK_BYTES", chunk)
    rng = random.Random(chunk)
    for _ in range(150):
        data = "".join(rng.choice(["a", "é", "\n", "\r", "\r\n", "long line"]) for _ in range(rng.randrange(25))).encode()
        data = rng.choice([b"", b"\xef\xbb\xbf"]) + data
        for size in (1, 2, 5, 1000):
            parts = [lines_between(io.BytesIO(data), at, at + size) for at in range(0, len(data), size)]
            assert [line.decode() for part in parts for line in part] == plain_lines(data), (data, size)


def test_numbers_lines_of_split_files(spark, tmp_path):
    rng = random.Random(1)
    files = {name: [f"{name} {i} " + "x" * rng.randrange(40) for i in range(n)] for name, n in
             {"a.tsv": 500, "b.tsv": 1, "c.tsv": 0, "d.tsv.gz": 70}.items()}
    for name, lines in files.items():
        data = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    (tmp_path / "_SUCCESS").write_text("no data\n")
    got = read_numbered_lines(spark, str(tmp_path), range_bytes=300)
    assert got.rdd.getNumPartitions() > 30
    assert sorted(map(tuple, got.collect())) == sorted(
        (name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    one = read_numbered_lines(spark, f"file:{tmp_path}/b.tsv").collect()
    assert [tuple(r) for r in one] == [("b.tsv", 1, files["b.tsv"][0])]


def test_rejected_lines_are_found_by_number(spark, tmp_path):
    (tmp_path / "log.tsv").write_text("u\tt\ta\tb\tc\td\n\nu\n1\t2\t3\t4\t5\t6\t7\n")
    got = preparation.listen_log_rejects(spark, files.log_tables(spark, str(tmp_path / "log.tsv"))).collect()
    assert sorted((r.source_file, r.line_no, r.reason) for r in got) == [
        ("log.tsv", 2, "blank"), ("log.tsv", 4, "too_many_fields")]
