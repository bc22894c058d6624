"""Execute transfer plans and summarize their results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.operators.tasks import null_columns
from treeferry.sinks.base import OUTCOME_SCHEMA, Destination, Transfer
from treeferry.sinks.versioned import BatchLog
from treeferry.sources.base import Source

COUNTED_STATUSES = (
    "uploaded",
    "skipped_unchanged",
    "skipped_exists",
    "skipped_collision",
    "dry_run",
    "not_attempted",
)

_ATTEMPTED = "action IN ('copy', 'failed')"


class Journal:
    """Stores plans, receipts of in-progress transfers, and outcomes of completed transfers under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.plans = BatchLog(spark, f"{path}/plans")
        self.outcomes = BatchLog(spark, f"{path}/outcomes")
        self.path = path

    def transfer(self, label: str, stop_on_error: bool = False) -> Transfer:
        """Return the transfer for a saved plan. The plan's attempt id disambiguates jobs that use the same label."""
        transfer_id = f"{label}-{self.plans.find(label).attempt}"
        return Transfer(
            transfer_id, stop_on_error, f"{self.path}/receipts/{transfer_id}"
        )


def transfer_files(
    plan: DataFrame, source: Source, destination: Destination, transfer: Transfer
) -> DataFrame:
    """Copy the files in a saved plan and return the non-skipped rows with the ``OUTCOME_SCHEMA`` columns.

    A failure produces a ``failed`` row with an ``error`` and doesn't affect other files, unless
    the transfer stops on errors. Runs eagerly: all copies have finished when this returns.
    """
    return destination.store(plan.where(_ATTEMPTED), source, transfer)


def execute_saved_plan(
    plan: DataFrame,
    source: Source,
    destination: Destination,
    journal: Journal,
    label: str,
    stop_on_error: bool = False,
) -> DataFrame:
    """Execute the plan saved under ``label`` and persist its outcomes, or reuse them if they already exist."""
    transfer = journal.transfer(label, stop_on_error)
    return journal.outcomes.once(
        label, lambda: transfer_files(plan, source, destination, transfer)
    )


def transfer_once(
    make_plan: Callable[[], DataFrame],
    source: Source,
    destination: Destination,
    journal: Journal,
    label: str,
    stop_on_error: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Save and execute a plan under ``label``, returning the plan and its outcomes. Completed steps are skipped."""
    plan = journal.plans.once(label, make_plan)
    return plan, execute_saved_plan(
        plan, source, destination, journal, label, stop_on_error
    )


def plan_to_results(plan: DataFrame) -> DataFrame:
    """Convert plan rows to results without transferring anything, using each row's action as its status."""
    return plan.withColumns({**null_columns(OUTCOME_SCHEMA), "status": F.col("action")})


def get_skipped_results(plan: DataFrame) -> DataFrame:
    """Return results for the plan rows that need no transfer."""
    return plan_to_results(plan.where(f"NOT ({_ATTEMPTED})"))


def combine_run_results(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union the saved transfer outcomes with the skipped rows, giving one result per plan row."""
    return outcomes.unionByName(get_skipped_results(plan))


def summarize_run(results: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``discovered`` files, ``failures`` and each other status. Without grouping, always returns one row."""
    return results.groupBy(*group_cols).agg(
        F.expr("count(status) AS discovered"),
        F.expr("count_if(status = 'failed') AS failures"),
        *(
            F.expr(f"count_if(status = '{status}') AS {status}")
            for status in COUNTED_STATUSES
        ),
    )


def job_summaries(results: DataFrame, job_ids: DataFrame) -> DataFrame:
    """Apply :func:`summarize_run` per ``job_id``, with zero counts for jobs that selected no files."""
    placeholder_rows = job_ids.selectExpr("job_id", "CAST(NULL AS STRING) AS status")
    return summarize_run(
        results.select("job_id", "status").union(placeholder_rows), ["job_id"]
    )
