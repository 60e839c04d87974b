"""Names for passing columns that a caller's table doesn't have yet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``table`` is called so in any case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
