"""Run a single sync: list, filter, plan, copy, update state and report.

The plan and the transfer outcomes are each written once and read back. Steps with side effects are
never recomputed, all decisions use the state and destination as of the start of the run,
and an interrupted run can be resumed by name.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.operators.changes import mark_unchanged
from treeferry.operators.crawl import LISTING_OPTIONS, crawl_jobs, read_recorded_pages
from treeferry.operators.early_stop import build_limited_manifest
from treeferry.operators.events import (
    ALL_EVENTS,
    AUDIT_FIELDS,
    EVENT_FIELDS,
    FILE_EVENTS,
    format_completion_events,
    parse_log_lines,
    format_discovery_events,
    format_file_events,
    prefilter_log_lines,
)
from treeferry.operators.manifest import build_job_manifest
from treeferry.operators.planning import plan_actions
from treeferry.operators.state import open_state_table, build_state_updates
from treeferry.operators.transfer import (
    Journal,
    job_summaries,
    plan_to_results,
    combine_run_results,
    summarize_run,
    get_skipped_results,
    execute_saved_plan,
)
from treeferry.operators.tree import create_starts_table
from treeferry.options import SyncOptions
from treeferry.reports.requests import trace_requests
from treeferry.sinks.base import Destination
from treeferry.sinks.receipts import STATUS_STARTED, read_receipts
from treeferry.sinks.versioned import BatchLog
from treeferry.sources.base import PAGE_SCHEMA, Source
from treeferry.storage import checkpoint_with_size, save

logger = logging.getLogger(__name__)

# Label suffix of the audit batch that a run commits before its first copy.
_PLANNED_SUFFIX = "-planned"


class Workspace:
    """Directory that stores a job's state table and each run's plan, transfer outcomes and audit events.

    Until a run commits a state, reads return ``initial_state``, or an empty table if there is none. The state
    doesn't record which destination was used, so use a separate workspace for each destination.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial_state: DataFrame | None = None,
        shared: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.state = open_state_table(spark, f"{path}/state", initial_state, shared)
        self.journal = Journal(spark, path)
        self.audit = BatchLog(spark, f"{path}/audit", "line STRING", "text")
        self.pages = BatchLog(spark, f"{path}/pages", PAGE_SCHEMA)

    def results(self, run: str) -> DataFrame:
        """Return the saved per-file results of a run."""
        plans = self.journal.plans
        outcomes = self.journal.outcomes
        if (outcome_batch := outcomes.find(run)) is None:
            raise FileNotFoundError(f"run {run} has no saved results under {self.path}")
        return combine_run_results(
            plans.read([plans.find(run)]), outcomes.read([outcome_batch])
        )

    def requests(self, run: str) -> DataFrame:
        """Return a run's copy requests with their timings, plus its listing pages if the run was ``traced``."""
        return trace_requests(read_recorded_pages(self.pages, run), self.results(run))

    def audit_events(
        self,
        run: str | None = None,
        fields: Sequence[str] = EVENT_FIELDS,
        event_types: Sequence[str] = ALL_EVENTS,
    ) -> DataFrame:
        """Return the parsed events of one run, or all runs, with ``run``, ``job_id`` and the file's ``listed_as`` path.

        For an in-progress or crashed run, this returns the planning events and each copy that has a receipt.
        Request only the ``fields`` and ``event_types`` you need, to avoid parsing the rest.
        """
        batches = (
            list(filter(None, map(self.audit.find, (run + _PLANNED_SUFFIX, run))))
            if run
            else self.audit.batches()
        )
        lines = self.audit.read(batches)
        labels = {batch.label for batch in batches}
        if set(event_types) & set(FILE_EVENTS):
            for unfinished_run in {
                label.removesuffix(_PLANNED_SUFFIX) for label in labels
            } - labels:
                if (
                    receipts := read_receipts(
                        self.spark, self.journal.transfer(unfinished_run).receipts
                    )
                ) is not None:
                    lines = lines.union(
                        format_file_events(
                            receipts.where(F.col("status") != STATUS_STARTED),
                            unfinished_run,
                        )
                    )
        events = parse_log_lines(
            prefilter_log_lines(lines, event_types),
            list(dict.fromkeys([*AUDIT_FIELDS, "path", *fields])),
        )
        return events.where(F.col("event").isin(*event_types)).selectExpr(
            "run",
            "job_id",
            "coalesce(listed_as, path) AS listed_as",
            "event",
            "event_time",
            *fields,
        )

    def progress(self, run: str) -> DataFrame:
        """Return a run's plan with each row's ``logged_status`` and ``logged_at``, which are null if it has no event.

        After a crash, the outcome of a planned copy with no event is unknown: its object may or may not exist.
        """
        events = self.audit_events(run, ["file_id", "status"], FILE_EVENTS).where(
            "file_id IS NOT NULL"
        )
        logged_statuses = events.selectExpr(
            "job_id",
            "file_id",
            "listed_as AS path",
            "coalesce(status, 'failed') AS logged_status",
            "event_time AS logged_at",
        )
        plans = self.journal.plans
        return plans.read([plans.find(run)]).join(
            logged_statuses, ["job_id", "file_id", "path"], "left"
        )


@dataclass(frozen=True)
class SyncReport:
    """A run's name, saved per-file results and job ids."""

    run: str
    results: DataFrame
    job_ids: DataFrame

    @property
    def jobs(self) -> DataFrame:
        """Status counts per job."""
        return job_summaries(self.results, self.job_ids)

    @cached_property
    def counts(self) -> Mapping[str, int]:
        """Status counts across all jobs."""
        return summarize_run(self.results).first().asDict()

    @property
    def discovered(self) -> int:
        return self.counts["discovered"]

    @property
    def failures(self) -> int:
        return self.counts["failures"]


class SyncFailed(RuntimeError):
    """Raised when a file fails with ``stop_on_error`` set. The results and completed uploads are already saved."""

    def __init__(self, report: SyncReport):
        super().__init__(f"run {report.run} stopped on an error: {dict(report.counts)}")
        self.report = report


def new_run_name() -> str:
    """Generate a unique run name that sorts by start time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def create_job_ids_table(spark: SparkSession, options: SyncOptions) -> DataFrame:
    """Create a single-row DataFrame with this job's ``job_id``."""
    return spark.range(options.job_id, options.job_id + 1, 1, 1).toDF("job_id")


def build_compared_manifest(
    links: DataFrame, options: SyncOptions, state: DataFrame | None
) -> DataFrame:
    """Build a job's manifest with the ``unchanged`` flag and row options, materialized for reuse."""
    return save(mark_unchanged(build_job_manifest(links, options), state)).withColumns(
        options.columns()
    )


def _list_and_compare(
    options: SyncOptions, source: Source, workspace: Workspace
) -> DataFrame:
    """List the source files and compare them with the state table.

    A recursive run with ``max_files`` lists only as deep as needed and reads only the state buckets for its files.
    """
    if options.max_files and options.is_recursive:
        files = checkpoint_with_size(
            build_limited_manifest(workspace.spark, source, options)
        )
        state = (
            workspace.state.rows_for(files.lookup_side())
            if options.skip_if_unchanged
            else None
        )
        return save(mark_unchanged(files.frame, state)).withColumns(options.columns())
    listing_options = {
        "descend": options.is_recursive,
        "page_size": options.page_size,
        "concurrency": options.concurrency,
    }
    start_folders = create_starts_table(workspace.spark, options.folder_id).withColumns(
        {k: F.lit(v) for k, v in listing_options.items()}
    )
    state = workspace.state.read() if options.skip_if_unchanged else None
    return build_compared_manifest(source.links(start_folders), options, state)


def _crawl_and_compare(
    options: SyncOptions, source: Source, workspace: Workspace, run: str
) -> DataFrame:
    option_cols = {
        name: F.lit(getattr(options, name))
        for name in LISTING_OPTIONS
        if name != "job_id"
    }
    links = crawl_jobs(
        source,
        create_job_ids_table(workspace.spark, options).withColumns(option_cols),
        workspace.pages,
        run,
    )
    return build_compared_manifest(
        links, options, workspace.state.read() if options.skip_if_unchanged else None
    )


def plan_job(
    options: SyncOptions,
    source: Source,
    destination: Destination,
    workspace: Workspace,
    traced_run: str | None = None,
) -> DataFrame:
    """Assign an ``action`` to each selected file. Disabled skip checks add no state join or destination probe.

    If ``traced_run`` is set, the listing pages are saved in the workspace under that run name.
    """
    if traced_run is None:
        manifest = _list_and_compare(options, source, workspace)
    else:
        manifest = _crawl_and_compare(options, source, workspace, traced_run)
    return plan_actions(manifest, destination if options.keep_existing else None)


def _log_counts(report: SyncReport) -> None:
    logger.info(
        "run %s: discovered %d, failures %d",
        report.run,
        report.discovered,
        report.failures,
    )


def run_plan(
    make_plan: Callable[[], DataFrame],
    job_ids: DataFrame,
    source: Source,
    destination: Destination,
    workspace: Workspace,
    run: str | None = None,
    stop_on_error: bool = False,
) -> SyncReport:
    """Save a plan, log its discovery and skip events, copy, then commit the state and remaining audit events.

    Steps that ``run`` has already completed are skipped.
    """
    run = run or new_run_name()
    logger.info("run %s: started", run)
    plan = workspace.journal.plans.once(run, make_plan)
    discovery_events = format_discovery_events(
        job_summaries(plan_to_results(plan), job_ids), run
    )
    workspace.audit.append(
        discovery_events.union(format_file_events(get_skipped_results(plan), run)),
        run + _PLANNED_SUFFIX,
    )
    outcomes = execute_saved_plan(
        plan, source, destination, workspace.journal, run, stop_on_error
    )
    report = SyncReport(run, combine_run_results(plan, outcomes), job_ids)
    with workspace.audit.appending(
        format_file_events(outcomes, run).union(
            format_completion_events(report.jobs, run)
        ),
        run,
    ):
        workspace.state.upsert(build_state_updates(outcomes, workspace.state.key), run)
    # The counts are already in the audit log, so only recompute them if INFO logging is enabled.
    if logger.isEnabledFor(logging.INFO):
        _log_counts(report)
    if stop_on_error and (report.failures or report.counts["not_attempted"]):
        raise SyncFailed(report)
    return report


def run_sync(
    options: SyncOptions,
    source: Source,
    destination: Destination,
    workspace: Workspace,
    run: str | None = None,
    traced: bool = False,
) -> SyncReport:
    """Copy the files selected by ``options``, except those that match a skip rule.

    Pass the name of an interrupted ``run`` to resume it. Its saved plan is reused, and objects with receipts
    and already uploaded parts of large files are recorded without being copied again.
    A ``traced`` run saves every listing page for :meth:`Workspace.requests` and can also be resumed
    mid-listing; it lists all folders regardless of ``max_files``.
    A dry run reads no file contents and writes to neither the destination nor the workspace, so it is never traced.

    Raises :class:`SyncFailed` if a file fails with ``stop_on_error`` set.
    """
    run, job_ids = run or new_run_name(), create_job_ids_table(workspace.spark, options)

    def make_plan() -> DataFrame:
        return plan_job(
            options,
            source,
            destination,
            workspace,
            run if traced and not options.dry_run else None,
        )

    if not options.dry_run:
        return run_plan(
            make_plan,
            job_ids,
            source,
            destination,
            workspace,
            run,
            options.stop_on_error,
        )
    report = SyncReport(run, plan_to_results(save(make_plan())), job_ids)
    _log_counts(report)
    if options.stop_on_error and report.failures:
        raise SyncFailed(report)
    return report
