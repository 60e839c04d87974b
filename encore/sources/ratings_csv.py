"""The six-column ratings CSV: scanning raw lines, writing and reading files.

File layout (one header per file, possibly repeated inside it)::

    ,song,Count,user_id,track_id,Rating
    0,One :by Alpha,3,0,0,5
    2,"Yes, No :by Alpha",2,0,2,3

A data line is ``row_id,song,Count,user_id,track_id,Rating``.  Fields may be
double-quoted to hold commas, with a doubled quote meaning one quote.
Nothing is trimmed.  The scan keeps a line when it splits into exactly six
CSV fields and its 4th-6th fields are base-10 integers; blank lines and
header copies are skipped.  ``row_id`` and ``Count`` become null when they
are not integers.  The line structure is checked by one anchored regular
expression, so splitting, validation and decoding stay JVM-side and give
the same answer whatever columns are selected later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import base10_int

# The header line the ratings writer emits: the unnamed index column, then
# the song label, the play count, user id, track id and rating.
RATINGS_HEADER = ",song,Count,user_id,track_id,Rating"
HEADER_NAMES = ("", "song", "Count", "user_id", "track_id", "Rating")

RATING_COLUMNS = ("row_id", "song", "play_count", "user_id", "track_id", "rating")

RATINGS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), True),
    T.StructField("song", T.StringType(), True),
    T.StructField("play_count", T.LongType(), True),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("track_id", T.LongType(), False),
    T.StructField("rating", T.IntegerType(), False),
])

# One CSV field: a quoted field (doubled quotes inside) or an unquoted one
# without commas or quotes.  Written in unrolled form, which keeps the
# regex engine from deep backtracking on very long labels.
CSV_FIELD_PATTERN = '("[^"]*(?:""[^"]*)*"|[^,"]*)'
SIX_FIELD_LINE_PATTERN = "^" + ",".join([CSV_FIELD_PATTERN] * 6) + "$"

LINE_BLANK = "blank"
LINE_HEADER = "header"
LINE_SIX_FIELDS = "six_fields"
LINE_MALFORMED = "malformed"


def line_kind(line: Column | str = "line") -> Column:
    """Classify a raw line: blank, header, six_fields or malformed."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.when(c == "", F.lit(LINE_BLANK))
            .when(c == RATINGS_HEADER, F.lit(LINE_HEADER))
            .when(c.rlike(SIX_FIELD_LINE_PATTERN), F.lit(LINE_SIX_FIELDS))
            .otherwise(F.lit(LINE_MALFORMED)))


_FIELDS_DDL = ", ".join(f"f{i} STRING" for i in range(1, 7))
# Decoding rules for a line already known to hold six well-formed fields:
# double quotes, a doubled quote inside meaning one, nothing trimmed, and
# an empty field kept as an empty string (the null marker never occurs).
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _is_data_line(line: Column) -> Column:
    return (line != "") & (line != RATINGS_HEADER) & line.rlike(SIX_FIELD_LINE_PATTERN)


def split_rating_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Lines with exactly six CSV fields, decoded: file, line_no and f1..f6 as text.

    One anchored regex checks the structure and ``from_csv`` decodes the
    fields, once per line.  The decoded record comes out of a generator, so
    filters on its fields stay above the parse instead of being pushed
    below it and re-running it.
    """
    line = F.col("line")
    record = F.from_csv(line, _FIELDS_DDL, _CSV_OPTIONS)
    return (lines.where(_is_data_line(line))
            .select(F.col(file_col).alias("file_name"),
                    F.col("line_no").cast("bigint").alias("line_no"),
                    F.inline(F.array(record)))
            # An empty unquoted field is decoded as null, but an empty label is a label.
            .withColumn("f2", F.coalesce("f2", F.lit(""))))


def scan_ratings(lines: DataFrame, file_col: str = "file_name",
                 drop_comma_labels: bool = False) -> DataFrame:
    """Typed rating rows; lines whose user, track or rating is not an integer are dropped.

    ``drop_comma_labels`` also drops every line that a plain split on commas
    would not cut into six pieces (a quoted label holding a comma), which
    reproduces readers that ignore CSV quoting.
    """
    if drop_comma_labels:
        lines = lines.where(F.size(F.split(F.col("line"), ",", -1)) == 6)
    split = split_rating_lines(lines, file_col)
    typed = split.select(
        "file_name", "line_no",
        base10_int("f1").alias("row_id"),
        F.col("f2").alias("song"),
        base10_int("f3").alias("play_count"),
        base10_int("f4").alias("user_id"),
        base10_int("f5").alias("track_id"),
        base10_int("f6").try_cast("int").alias("rating"))
    return typed.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
                       & F.col("rating").isNotNull())


def scan_track_names(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Track labels from every six-field line whose track id is an integer.

    Keeps lines the rating scan drops for a bad user id or rating.
    """
    split = split_rating_lines(lines, file_col)
    return (split.select("file_name", "line_no",
                         base10_int("f1").alias("row_id"),
                         base10_int("f5").alias("track_id"),
                         F.col("f2").alias("song"))
            .where(F.col("track_id").isNotNull()))


def export_quality(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: all lines, blank lines, header copies, kept ratings and the rest.

    Two per-file aggregates (one over raw lines, one over kept rows), joined
    on the file name; both are one row per file.
    """
    line = F.col("line")
    counts = lines.groupBy(F.col(file_col).alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(line == "", 1)).alias("n_blank"),
        F.count(F.when(line == RATINGS_HEADER, 1)).alias("n_header"))
    kept = scan_ratings(lines, file_col).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_kept"))
    return (counts.join(kept, "file_name", "left")
            .select("file_name", "n_lines", "n_blank", "n_header",
                    F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"))
            .withColumn("n_rejected",
                        F.col("n_lines") - F.col("n_blank") - F.col("n_header") - F.col("n_kept")))


def write_ratings_csv(ratings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rating rows as CSV with the six-column header and the index first.

    Fields are quoted only when they hold a comma, quote or line break;
    quotes are doubled; leading and trailing spaces are kept.  Null and empty
    labels are both written as an empty field and read back as empty.
    """
    out = ratings.select(*[F.col(c).alias(h) for c, h in zip(RATING_COLUMNS, HEADER_NAMES)])
    (out.write.mode(mode)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", False)
     .option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", "")
     .csv(path))


def read_ratings_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder of ratings CSV files as raw (file_name, line_no, line) rows.

    ``line_no`` is the ordinal of the line within the read, increasing
    through each file, which is all the scan needs for file order.
    """
    return (spark.read.text(path)
            .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                    (F.monotonically_increasing_id() + 1).alias("line_no"),
                    F.col("value").alias("line")))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV folder back into typed rows (the scan's rules)."""
    return scan_ratings(read_ratings_lines(spark, path)).select(*RATING_COLUMNS)
