"""Streaming upserts that handle late, duplicate and out-of-order rows.

Each batch is merged with the existing rows for its keys, and only the affected buckets are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeferry.functions.text import with_column_evaluated_once
from treeferry.functions.times import MICROS_PER_HOUR, parse_timestamp
from treeferry.operators.pages import (
    decode_pages,
    latest_entries,
    page_entries,
    rejected_pages,
)
from treeferry.operators.state import merge_receipts, open_state_table
from treeferry.operators.tree import ITEM_COLUMNS, drop_folders
from treeferry.sinks.keyed import KeyedTable
from treeferry.sinks.versioned import BatchLog
from treeferry.streaming.base import StreamJob


class StateUpsert(StreamJob):
    """Upserts upload receipts into the sync state. An older receipt never overwrites a newer one."""

    def __init__(
        self, spark: SparkSession, path: str, initial_state: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.state = open_state_table(spark, f"{path}/state", initial_state)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def publish(self, batch_df: DataFrame, label: str) -> None:
        merge_receipts(self.state, batch_df, label)

    def result(self) -> DataFrame:
        return self.state.read()


class ListingIngest(StreamJob):
    """Builds a catalog of folder contents from raw listing responses. Invalid responses go to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "folder_id STRING, file_id STRING, name STRING, mime_type STRING, modified_time STRING, size BIGINT, "
            "fetched_at TIMESTAMP, request_id BIGINT, entry_no INT"
        )
        self.catalog = KeyedTable(
            spark, f"{path}/catalog", schema, ["folder_id", "file_id"]
        )
        self.quarantine = BatchLog(spark, f"{path}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_pages(stream_df).withColumn(
            "body", F.expr("if(problem IS NULL, NULL, body)")
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append(rejected_pages(batch_df), label)
        entries_df = (
            page_entries(batch_df)
            .where("file_id IS NOT NULL")
            .select(*self.catalog.columns)
        )
        self.catalog.upsert(
            latest_entries(entries_df.unionByName(self.catalog.rows_for(entries_df))),
            label,
        )

    def result(self) -> DataFrame:
        return self.catalog.read().select(
            "folder_id", "file_id", *ITEM_COLUMNS, "fetched_at"
        )


class EditBursts(StreamJob):
    """Sessionizes each file's edits from listings into bursts. A late edit can merge two published bursts."""

    def __init__(self, spark: SparkSession, path: str, gap_hours: int = 48):
        super().__init__(spark, path)
        self.gap_micros = int(gap_hours * MICROS_PER_HOUR)
        schema = (
            "file_id STRING, first_edit TIMESTAMP, last_edit TIMESTAMP, edits BIGINT"
        )
        self.bursts = KeyedTable(spark, f"{path}/bursts", schema, ["file_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        edits_df = with_column_evaluated_once(
            drop_folders(stream_df), "edit", parse_timestamp(F.col("modified_time"))
        )
        return (
            edits_df.select("file_id", "edit")
            .where("edit IS NOT NULL")
            .dropDuplicates()
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        new_edits_df = batch_df.selectExpr(
            "file_id", "edit AS first_edit", "edit AS last_edit", "1L AS edits"
        )
        file_window = Window.partitionBy("file_id").orderBy("first_edit")
        max_prev_end = F.max(F.unix_micros("last_edit")).over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_df = (
            new_edits_df.unionByName(self.bursts.rows_for(batch_df))
            .withColumn(
                "after_gap",
                F.unix_micros("first_edit") - max_prev_end > self.gap_micros,
            )
            .withColumn("burst", F.count_if("after_gap").over(file_window))
            .groupBy("file_id", "burst")
            .agg(
                F.expr("min(first_edit) first_edit"),
                F.expr("max(last_edit) last_edit"),
                F.expr("sum(edits) edits"),
            )
        )
        self.bursts.upsert(merged_df, label)

    def result(self) -> DataFrame:
        return self.bursts.read()
