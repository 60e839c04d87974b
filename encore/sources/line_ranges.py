"""Lines of text files with their true line numbers, however many tasks share a file.

Files are cut into byte ranges, and a line belongs to the range where it begins.  A first pass
only counts the lines of each range; the running total over a file's ranges is the number of
lines before each one.  The second pass numbers the lines inside its range and adds that total, so no
line is ever shuffled and no file is read by one task alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from encore.session import share_package, write_and_read

RANGE_BYTES = 64 << 20

_CHUNK_BYTES = 1 << 20
_BATCH_LINES = 10_000
_BREAK = re.compile(rb"\r\n?|\n")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_COMPRESSED = (".gz", ".bz2", ".zst", ".lz4")


def lines_between(file, start: int, end: int | None) -> Iterator[bytes]:
    """The lines that begin at offsets from ``start`` to before ``end``, without their breaks.

    Lines end in a line feed, a carriage return or both.  A last line without a break counts, an
    empty rest behind the last break doesn't.
    """
    # The byte before the range tells whether a line begins right at its start.
    begin = max(start - 1, 0)
    if begin:
        file.seek(begin)
    rest, is_whole = b"", start == 0
    while chunk := file.read(max(_CHUNK_BYTES, len(rest))):
        rest, at = rest + chunk, 0
        if begin == 0 and is_whole and rest.startswith(_BYTE_ORDER_MARK):
            rest, begin = rest[len(_BYTE_ORDER_MARK):], len(_BYTE_ORDER_MARK)
        for found in _BREAK.finditer(rest):
            if found.end() == len(rest) and found[0] == b"\r":
                # A line feed may follow in the next chunk.
                break
            if is_whole:
                yield rest[at:found.start()]
            at, is_whole = found.end(), True
            if end is not None and begin + at >= end:
                return
        rest, begin = rest[at:], begin + at
    if is_whole and rest:
        yield rest.removesuffix(b"\r")


@dataclass
class LineRange(InputPartition):
    """Bytes of one file; ``end`` is None where a file can only be read as a whole."""

    path: str
    start: int
    end: int | None


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; takes the addresses that Spark uses."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", path)))


class _RangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.range_bytes = int(options["range_bytes"])
        self.only_count = options["only_count"] == "true"

    def partitions(self) -> list[LineRange]:
        system, path = _file_system(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        if found.type == fs.FileType.Directory:
            # As in Spark, names that begin with a dot or an underscore are not data.
            files = [f for f in system.get_file_info(fs.FileSelector(path)) if f.is_file and f.base_name[0] not in "._"]
        else:
            files = [found]
        return [LineRange(f.path, start, None if f.path.endswith(_COMPRESSED) else start + self.range_bytes)
                for f in sorted(files, key=lambda f: f.path)
                for start in range(0, 1 if f.path.endswith(_COMPRESSED) else f.size, self.range_bytes)]

    def read(self, part: LineRange) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.path)
        with (system.open_input_stream if part.end is None else system.open_input_file)(part.path) as file:
            lines = lines_between(file, part.start, part.end)
            if self.only_count:
                yield pa.record_batch({"path": [part.path], "start": pa.array([part.start], pa.int64()),
                                       "n_lines": pa.array([sum(1 for _ in lines)], pa.int64())})
                return
            place = 0
            while batch := [line.decode("utf-8", "replace") for _, line in zip(range(_BATCH_LINES), lines)]:
                yield pa.record_batch({
                    "path": pa.array([part.path] * len(batch), pa.string()),
                    "start": pa.array([part.start] * len(batch), pa.int64()),
                    "place": pa.array(range(place + 1, place + len(batch) + 1), pa.int64()),
                    "line": pa.array(batch, pa.string())})
                place += len(batch)


class LineRanges(DataSource):
    """Lines by file, byte range and place in the range, or only how many there are in each range."""

    @classmethod
    def name(cls) -> str:
        return "line_ranges"

    def schema(self) -> str:
        return "path string, start long, " + (
            "n_lines long" if self.options["only_count"] == "true" else "place long, line string")

    def reader(self, schema) -> DataSourceReader:
        return _RangeReader(dict(self.options))


def read_numbered_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(source_file, line_no, line) of a text file or of all files in a folder; numbers begin at 1 in each file.

    ``source_file`` is the file's name without its folder.  Compressed files can't be
    cut and are read by one task each.  Files that arrive after the lines were counted are left out.
    """
    share_package(spark)
    spark.dataSource.register(LineRanges)

    def scan(only_count: bool) -> DataFrame:
        return (spark.read.format(LineRanges.name()).option("range_bytes", range_bytes)
                .option("only_count", str(only_count).lower()).load(path))

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per range. Written, so that its size is known when Spark chooses how to join it.
    before = write_and_read(scan(True).select(
        "path", "start", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("before")), "line-counts")
    return scan(False).join(before, ["path", "start"]).select(
        F.element_at(F.split("path", "/"), -1).alias("source_file"),
        (F.col("before") + F.col("place")).alias("line_no"), "line")
