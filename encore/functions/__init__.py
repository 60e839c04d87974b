"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it runs inside whole-stage code generation with no Python in the loop.
"""
from encore.functions.hashing import split_bucket, unit_interval_hash
from encore.functions.text import (
    MISSING_TOKENS,
    base10_int,
    missing_to_null,
    song_label,
    strip_non_ascii,
    unquote_field,
)

__all__ = [
    "MISSING_TOKENS",
    "base10_int",
    "missing_to_null",
    "song_label",
    "split_bucket",
    "strip_non_ascii",
    "unit_interval_hash",
    "unquote_field",
]
