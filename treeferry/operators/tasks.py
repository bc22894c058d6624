"""Helpers for making per-file calls to a remote system inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructType

from treeferry.operators.skew import with_row_numbers

Record = dict[str, object]

_BATCH_ROWS = 2048
_BATCH_BYTES = 32 << 20
_NULL_SAFE_TYPES = (
    pa.string(),
    pa.large_string(),
    pa.binary(),
    pa.large_binary(),
    pa.bool_(),
)


def extend_schema(schema: StructType, ddl: str) -> StructType:
    """Return a nullable copy of ``schema`` with the fields of a DDL string appended."""
    return StructType([*schema.toNullable(), *StructType.fromDDL(ddl)])


def null_columns(ddl: str) -> dict[str, Column]:
    """Return a typed null column for each field in a DDL string."""
    return {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(ddl)
    }


def _fast_to_pylist(column: pa.Array) -> list:
    """Convert an array to a list. Much faster than ``to_pylist``, which creates an Arrow scalar for every value."""
    data_type = column.type
    if column.null_count == len(column):
        return [None] * len(column)
    if data_type in _NULL_SAFE_TYPES:
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(data_type):
        values = (
            (column.fill_null(0) if column.null_count else column).to_numpy().tolist()
        )
    elif pa.types.is_map(data_type):
        offsets = column.offsets.to_numpy()
        entries = column.values[offsets[0] : offsets[-1]].flatten()
        pairs = list(zip(*map(_fast_to_pylist, entries)))
        bounds = (offsets - offsets[0]).tolist()
        values = [pairs[start:stop] for start, stop in zip(bounds, bounds[1:])]
    else:
        return column.to_pylist()
    if not column.null_count:
        return values
    return [
        value if is_valid else None
        for value, is_valid in zip(values, _fast_to_pylist(column.is_valid()))
    ]


def batch_records(batch: pa.RecordBatch) -> Iterator[Record]:
    """Iterate over a batch's rows as dicts, converting one column at a time."""
    field_names = batch.schema.names
    return (
        dict(zip(field_names, row)) for row in zip(*map(_fast_to_pylist, batch.columns))
    )


def map_records(
    rows: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``func`` as dicts, transferring the data in Arrow batches of bounded size.

    Output keys that are not in the schema are ignored, and missing fields are null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    field_names = schema.fieldNames()
    variable_length_fields = [
        field.name
        for field in schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]

    def to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, data_type)
            for values, data_type in zip(zip(*buffer), arrow_schema.types)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in func(chain.from_iterable(map(batch_records, batches))):
            buffer.append(tuple(map(record.get, field_names)))
            buffer_bytes += sum(
                map(len, filter(None, map(record.get, variable_length_fields)))
            )
            if len(buffer) >= _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return rows.mapInArrow(process_partition, schema)


def task_count(rows: DataFrame, *limits: int | None) -> int:
    """Return the task concurrency for remote calls: the smallest limit, or the default parallelism if none is set."""
    return min(
        (limit for limit in limits if limit),
        default=rows.sparkSession.sparkContext.defaultParallelism,
    )


def format_error(error: Exception) -> str:
    """Format an exception for an ``error`` column."""
    return f"{type(error).__name__}: {error}"


def balance_batches(
    files: DataFrame, num_batches: int, id_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Add ``cost_bytes`` and ``batch_no``, assigning files to batches round-robin in descending order of size.

    File counts differ by at most one, and no batch exceeds its share of the bytes by more than the size
    of the largest file. Ties are broken by ``id_cols``, so the result doesn't depend on input order.
    """
    files_with_cost = files.selectExpr("*", "greatest(size, 1L) AS cost_bytes")
    ranked = with_row_numbers(files_with_cost, [F.desc("cost_bytes"), *id_cols])
    return ranked.selectExpr(
        *files_with_cost.columns,
        f"CAST((position - 1) % {int(num_batches)} AS INT) AS batch_no",
    )
