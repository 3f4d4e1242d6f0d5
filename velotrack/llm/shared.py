"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows a table may have to be sent to every executor.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, values: Column | None = None) -> DataFrame:
    """``df``, a checkpointed table of narrow rows, marked for broadcast if it proves to be small.

    ``values`` counts the values in a row's array, if it has one. A table of more than
    ``BROADCAST_ROWS`` rows or values is returned as it is, and Spark joins it by a shuffle.
    """
    total = df.agg(F.count("*") if values is None else F.sum(values)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8: what stands between spaces and ASCII control white space."""
    return [] if text is None else text.encode("utf-8", "surrogatepass").split()


def map_batches(df: DataFrame, schema: str,
                rows: Callable[[list, list], dict[str, list]]) -> DataFrame:
    """Apply ``rows(first column, second column) -> columns`` to every Arrow batch of ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rows(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_pydict(found, schema=target)

    return df.mapInArrow(run, schema)
