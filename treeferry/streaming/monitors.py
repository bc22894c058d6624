"""Streaming monitors over the job logs."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.functions.times import MICROS_PER_SECOND, truncate_to_utc_hour
from treeferry.operators.events import FILE_EVENTS, RUN_EVENTS, extract_log_events
from treeferry.sinks.keyed import KeyedTable
from treeferry.storage import save
from treeferry.streaming.base import StreamJob

_BITMAP_KEY = ["run_id", "word_no"]


class _Monitor(StreamJob):
    """A materialized view of the log stream. Each batch upserts the rows it changes."""

    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/table", self.schema, self.key)

    def result(self) -> DataFrame:
        return self.table.read()


class _EventCounter(_Monitor):
    """Aggregates file events, deduplicating them no matter how late the duplicates arrive.

    Processed lines are tracked in a per-run bitmap of 64-bit words, so each line takes one bit and large
    runs are spread over many keys. A batch reads only the affected words and totals, as of before that batch.
    """

    totals: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.seen = KeyedTable(
            spark,
            f"{path}/seen",
            "run_id BIGINT, word_no INT, bits BIGINT",
            _BITMAP_KEY,
        )

    @abstractmethod
    def tally(self, events_df: DataFrame) -> DataFrame:
        """Map events to increments in the table's schema, to be combined by the SQL aggregates in ``totals``."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = extract_log_events(stream_df, ["status"], FILE_EVENTS)
        return events_df.selectExpr(
            "* EXCEPT (line_no)",
            "line_no >> 6 AS word_no",
            "1L << (line_no & 63) AS bit",
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        seen_df = save(self.seen.rows_for(batch_df, before=label))
        new_events_df = (
            batch_df.distinct()
            .join(seen_df, _BITMAP_KEY, "left")
            .where("coalesce(bits & bit, 0) = 0")
        )
        delta_df = save(self._combined(self.tally(new_events_df)))
        self.table.upsert(
            self._combined(
                delta_df.unionByName(self.table.rows_for(delta_df, before=label))
            ),
            label,
        )
        bitmap_df = (
            seen_df.union(batch_df.select(*_BITMAP_KEY, "bit"))
            .groupBy(*_BITMAP_KEY)
            .agg(F.expr("bit_or(bits) AS bits"))
        )
        self.seen.upsert(bitmap_df, label)

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*map(F.expr, self.totals))


class StatusCounts(_EventCounter):
    """Counts file outcomes per UTC hour across all jobs."""

    schema = (
        "hour_start TIMESTAMP, outcome STRING, events BIGINT, last_event_at TIMESTAMP"
    )
    key = ("hour_start", "outcome")
    totals = ("sum(events) AS events", "max(last_event_at) AS last_event_at")

    def tally(self, events_df: DataFrame) -> DataFrame:
        return events_df.select(
            truncate_to_utc_hour(F.col("event_time")).alias("hour_start"),
            F.expr(
                "if(event = 'file_failed', 'failed', coalesce(status, 'unknown')) AS outcome"
            ),
            F.lit(1).alias("events"),
            F.col("event_time").alias("last_event_at"),
        )


class FailureAlerts(_EventCounter):
    """Reports one-hour windows, sliding every 15 minutes, where a job's failure count and rate meet the thresholds.

    The table stores counts for all windows, since late events can trigger or retract an alert.
    """

    schema = "job_id BIGINT, window_start TIMESTAMP, attempts BIGINT, failures BIGINT"
    key = ("job_id", "window_start")
    totals = ("sum(attempts) AS attempts", "sum(failures) AS failures")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_failures: int = 5,
        min_failure_rate: float = 0.5,
    ):
        super().__init__(spark, path)
        self.least_failures = min_failures
        self.least_share = min_failure_rate

    def tally(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.where(
                "event = 'file_failed' OR NOT status <=> 'skipped_unchanged'"
            )
            .withColumn("hour", F.window("event_time", "60 minutes", "15 minutes"))
            .selectExpr(
                "job_id",
                "hour.start AS window_start",
                "1 AS attempts",
                "int(event = 'file_failed') failures",
            )
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("failure_share", F.col("failures") / F.col("attempts"))
            .where(
                (F.col("failures") >= self.least_failures)
                & (F.col("failure_share") >= self.least_share)
            )
        )


class RunMonitor(_Monitor):
    """Matches each run's start and completion events, which may arrive in either order and with any delay."""

    output_mode = "update"
    schema = "job_id BIGINT, run_id BIGINT, started_at TIMESTAMP, completed_at TIMESTAMP, verdict STRING"
    key = ("job_id", "run_id")

    def __init__(self, spark: SparkSession, path: str, slow_after_seconds: int = 30):
        super().__init__(spark, path)
        self.slow_after_micros = int(slow_after_seconds * MICROS_PER_SECOND)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            extract_log_events(stream_df, kinds=RUN_EVENTS)
            .groupBy(*self.key)
            .agg(
                F.expr(
                    "min(if(event = 'discovered_files', event_time, NULL)) AS started_at"
                ),
                F.expr(
                    "max(if(event = 'run_complete', event_time, NULL)) AS completed_at"
                ),
            )
            .selectExpr(
                "*",
                f"""CASE WHEN started_at IS NULL THEN 'start_missing'
                         WHEN completed_at IS NULL THEN 'unfinished'
                         WHEN unix_micros(completed_at) - unix_micros(started_at) > {self.slow_after_micros} THEN 'slow'
                         ELSE 'on_time' END AS verdict""",
            )
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)
