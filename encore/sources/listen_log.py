"""Raw tab-separated listening-log lines into six named text fields.

A dump line holds, tab-separated and with no header: user key, ISO time,
artist key, artist name, track key, track name.  Parsing follows the rules
of a pandas-defaults CSV reader, which is how such dumps are usually read:

* an empty line is skipped ('blank');
* a line with more than six fields is skipped ('too_many_fields');
* a line with fewer fields is padded with nulls;
* a field wholly wrapped in double quotes loses them, ``""`` inside meaning ``"``;
* an empty field or a missing-value token (``NA``, ``null`` ...) becomes null;
* nothing is trimmed and case is kept; the time stays text.

The input is a DataFrame of lines with ``source_file`` and ``line_no``; the
split is a built-in ``split`` on the tab, so parsing never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import MISSING_TOKENS, missing_to_null, unquote_field

LISTEN_FIELDS = ("user_key", "ts", "artist_key", "artist_name", "track_key", "track_name")

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LISTEN_RECORD_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False),
     T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in LISTEN_FIELDS])

REJECT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

REJECT_BLANK = "blank"
REJECT_TOO_MANY_FIELDS = "too_many_fields"


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def reject_reason(line: Column | str = "line", n_fields: int = len(LISTEN_FIELDS)) -> Column:
    """Why a line is skipped, or null when it parses into a record."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.when(c == "", F.lit(REJECT_BLANK))
            .when(F.size(_fields(c)) > n_fields, F.lit(REJECT_TOO_MANY_FIELDS)))


def decode_field(raw: Column, tokens=MISSING_TOKENS) -> Column:
    """Unquote a raw field, then map empty and missing-value tokens to null."""
    return missing_to_null(unquote_field(raw), tokens)


def parse_log_lines(lines: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Records of every line that is not blank and has at most six fields.

    Each line is split once; the decoded record comes out of a generator,
    so filters on its fields stay above the parse instead of being pushed
    below it and re-running the split for every reference.
    """
    split = (lines.where(reject_reason("line").isNull())
             .select("source_file", F.col("line_no").cast("bigint").alias("line_no"),
                     _fields(F.col("line")).alias("_parts")))
    record = F.struct(*[decode_field(F.get(F.col("_parts"), i), tokens).alias(name)
                        for i, name in enumerate(LISTEN_FIELDS)])
    return split.select("source_file", "line_no", F.inline(F.array(record)))


def log_line_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine: every line the parser skips, with the reason, text unchanged."""
    return (lines.withColumn("reason", reject_reason("line"))
            .where(F.col("reason").isNotNull())
            .select("source_file", F.col("line_no").cast("bigint").alias("line_no"),
                    "reason", "line"))


def read_listen_log_text(spark, path: str) -> DataFrame:
    """Read a folder of tab-separated dump files as (source_file, line_no, line).

    ``line_no`` is the ordinal of the line within the read, increasing
    through each file; parsing and quarantine do not depend on it.  ``line_ranges`` gives
    true line numbers for a second pass over the files.
    """
    return (spark.read.text(path)
            .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
                    (F.monotonically_increasing_id() + 1).alias("line_no"),
                    F.col("value").alias("line")))
