"""Running a Python function over the rows of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_records(df: DataFrame, columns: list, make: Callable[[], Callable[..., Iterable[tuple]]], schema: str,
                max_chars: int = 4_000_000) -> DataFrame:
    """Apply a function to slices of rows and return the records that it yields.

    ``make`` runs once per task and returns the function, so models and tables load once. The
    function gets one list per column of ``columns`` and yields tuples in the order of
    ``schema``. A slice holds whole rows with at most ``max_chars`` characters of text (or one
    longer row), which bounds the memory of a task whatever the texts' lengths are. If the
    function has an attribute ``finish``, its records follow after the last row of the task.
    """
    picked = df.select(*[(F.col(c) if isinstance(c, str) else c).alias(f"c{i}") for i, c in enumerate(columns)])
    arrow_schema = _arrow_schema(StructType.fromDDL(schema))

    def packed(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        records = list(records)
        if records:
            arrays = [pa.array(values, type=field.type) for values, field in zip(zip(*records), arrow_schema)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in _slices(batch, max_chars):
                yield from packed(apply(*[column.to_pylist() for column in part.columns]))
        yield from packed(getattr(apply, "finish", tuple)())

    return picked.mapInArrow(run, schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _slices(batch: pa.RecordBatch, max_chars: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the bytes of its columns pass ``max_chars``."""
    rows = batch.num_rows
    if rows == 0:
        return
    step = max(1, int(rows * max_chars / max(batch.nbytes, 1)))
    start = 0
    while start < rows:
        part = batch.slice(start, step)
        while part.num_rows > 1 and part.nbytes > 2 * max_chars:
            part = part.slice(0, part.num_rows // 2)
        yield part
        start += part.num_rows
