"""Text cleanup expressions for names, raw fields and integer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the log reader treats as missing, besides the empty field.
# These are default missing-value markers of the pandas CSV reader, which
# dumps like these are commonly read with.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")

# The separator between track name and artist name in a song label.
SONG_SEPARATOR = " :by "

_NON_ASCII = r"[^\x00-\x7F]"
_BASE10_INT = r"^[+-]?[0-9]+$"


def strip_non_ascii(col: Column | str) -> Column:
    """Delete every code point of 128 or above; no trimming, no case change."""
    return F.regexp_replace(_col(col), _NON_ASCII, "")


def song_label(track_name: Column | str, artist_name: Column | str) -> Column:
    """``<track name> :by <artist name>``, the label a rating row carries."""
    return F.concat(_col(track_name), F.lit(SONG_SEPARATOR), _col(artist_name))


def unquote_field(col: Column | str) -> Column:
    """Drop a surrounding pair of double quotes; a doubled quote inside is one quote.

    A field that does not both start and end with a quote is returned as is.
    """
    c = _col(col)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    inner = F.substring(c, 2, F.greatest(F.length(c) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def missing_to_null(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null for an empty field or one of the missing-value tokens, else the field."""
    c = _col(col)
    return F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def base10_int(col: Column | str) -> Column:
    """The field as a bigint when it is a base-10 integer (optional sign), else null.

    Stricter than a cast: ``3.0``, `` 3`` and ``x`` are all rejected, and
    values beyond the bigint range give null instead of an error.
    """
    c = _col(col)
    return F.when(c.rlike(_BASE10_INT), c.try_cast("bigint"))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
