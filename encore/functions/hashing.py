"""Seeded hashes that make splits, samples and starting factors reproducible.

Each value depends only on the seed and the row's own key, never on the
partitioning or the order rows arrive in, so reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def split_bucket(user_id: Column | str, track_id: Column | str,
                 buckets: int = 10, seed: str | None = None) -> Column:
    """Bucket 0..buckets-1 of a rating from the MD5 of ``'<user_id>:<track_id>'``.

    The first 8 hex digits of the lower-case hex digest, read as an unsigned
    integer, modulo ``buckets``.  With a seed the text becomes
    ``'<seed>:<user_id>:<track_id>'``.  The same rule is easy to state in
    any SQL engine, which keeps the split checkable.
    """
    parts = [_col(user_id).cast("string"), F.lit(":"), _col(track_id).cast("string")]
    if seed is not None:
        parts = [F.lit(f"{seed}:")] + parts
    prefix = F.substring(F.md5(F.concat(*parts)), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(buckets))


def unit_interval_hash(*cols: Column | str | int) -> Column:
    """A uniform double in [0, 1) from an xxhash64 of the given values."""
    parts = [F.lit(c) if isinstance(c, int) else _col(c) for c in cols]
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return bits.cast("double") / F.lit(_TWO_POW_53)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
