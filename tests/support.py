"""Shared test helpers for Spark sessions, test data and result comparison."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treeferry import build_session
from treeferry.functions.items import FOLDER_MIME_TYPE
from treeferry.sources.table_source import TableSource
from treeferry.sources.tables import SCHEMAS


def start_session() -> SparkSession:
    spark = build_session(
        # Allow two attempts per task so that failed tasks are retried, as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Short jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a test DataFrame. ``schema`` is a DDL string or table name; fields missing from a mapping are null."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def item(file_id: str, name: str, *parents: str, **overrides) -> dict:
    return {
        "file_id": file_id,
        "name": name,
        "parents": list(parents),
        "trashed": False,
        **overrides,
    }


def folder(file_id: str, name: str, *parents: str, **overrides) -> dict:
    return item(file_id, name, *parents, mime_type=FOLDER_MIME_TYPE, **overrides)


def make_table_source(spark, contents: dict[str, bytes | None]) -> TableSource:
    bodies = [
        (name, content) for name, content in contents.items() if content is not None
    ]
    catalog_df = frame(
        spark, "source_catalog", [item(name, name, "root") for name in contents]
    )
    return TableSource(catalog_df, frame(spark, "file_bodies", bodies))


def get_peak_concurrency(rows: list[dict]) -> int:
    return max(
        sum(
            other["started_at"] <= row["started_at"] < other["finished_at"]
            for other in rows
        )
        for row in rows
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    records = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in records), key=repr)


def get_query_plan(df: DataFrame) -> str:
    output = io.StringIO()
    with redirect_stdout(output):
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).replace("Etc/UTC", "UTC"))
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"
