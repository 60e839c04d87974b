"""Column functions that work on texts inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from encore.session import share_package

# Characters or bytes handed to a function of many texts at once.
GROUP_SIZE = 1 << 20


def _groups(batch: pa.Array) -> Iterator[list]:
    """The values of a batch in runs of about ``GROUP_SIZE``, so memory doesn't follow the batch."""
    group, size = [], 0
    for value in batch:
        value = value.as_py()
        group.append(value)
        size += len(value) if value else 0
        if size >= GROUP_SIZE:
            yield group
            group, size = [], 0
    if group:
        yield group


def texts_function(prepare: Callable[[], Callable[[list], list[tuple]]], returns: str):
    """A column function from one column to a struct column of type ``returns``.

    ``prepare`` runs once per task and gives the function from a list of values to
    a list of tuples in field order, so tables and automata are built once.  The function is marked
    nondeterministic only so that Spark never evaluates it twice, for a filter
    and for a projection; it must give equal results for equal values.
    """
    schema = T.StructType.fromDDL(returns)
    share_package(SparkSession.active())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in schema]
        many = prepare()

        def structs(rows: list[tuple]) -> pa.Array:
            columns = list(zip(*rows)) or [()] * len(fields)
            return pa.StructArray.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, fields)], fields=fields)

        for batch in batches:
            yield pa.concat_arrays([structs(many(group)) for group in _groups(batch)] or [structs([])])

    return F.arrow_udf(run, schema).asNondeterministic()


def text_function(prepare: Callable[[], Callable], returns: str):
    """As ``texts_function``, for a function from one value to one tuple."""
    def each() -> Callable[[list], list[tuple]]:
        one = prepare()
        return lambda values: [one(value) for value in values]

    return texts_function(each, returns)
