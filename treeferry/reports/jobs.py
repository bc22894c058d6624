"""Reports on conflicts and overlaps between configured jobs, and on job freshness.

Job pairs come from equi-joins on the shared resource, which avoids a cross join of all jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.keys import key_prefixes
from treeferry.functions.times import MICROS_PER_HOUR
from treeferry.operators.events import extract_log_events
from treeferry.operators.skew import salted_join
from treeferry.operators.tree import find_descendant_folders
from treeferry.storage import checkpoint, checkpoint_with_size, save


def _get_job_locations(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each job's prefix and state path as ``shared``, and those rows exploded by enclosing prefix.

    The exploded rows keep the job's original location in ``own``.
    """
    locations = jobs.selectExpr(
        "job_id", "concat('bucket ', bucket) AS space", "normal_prefix AS shared"
    ).union(
        jobs.where("state_path IS NOT NULL").selectExpr(
            "job_id", "'state'", "state_path"
        )
    )
    enclosing = F.when(F.col("space") == "state", F.array("shared")).otherwise(
        key_prefixes(F.col("shared"))
    )
    return locations, locations.select(
        "job_id",
        "space",
        F.col("shared").alias("own"),
        F.explode(enclosing).alias("shared"),
    )


def find_conflicting_locations(jobs: DataFrame) -> DataFrame:
    """Return one row per prefix or state path that valid jobs share, or that contains another job's prefix.

    Reports the same conflicts as :func:`find_config_conflicts`, but in at most two rows per job.
    """
    _, enclosing_locations = _get_job_locations(jobs)
    return (
        enclosing_locations.groupBy("space", "shared")
        .agg(
            F.expr("count_if(own = shared) AS jobs"),
            F.expr("count_if(own <> shared) AS nested_jobs"),
            F.expr("min(if(own = shared, job_id, NULL)) AS first_job"),
        )
        .where("jobs > 0 AND jobs + nested_jobs > 1")
        .selectExpr(
            "if(space = 'state', 'state', 'prefix') AS kind",
            "if(space = 'state', NULL, substr(space, length('bucket ') + 1)) AS bucket",
            "* EXCEPT (space)",
        )
    )


def find_config_conflicts(jobs: DataFrame) -> DataFrame:
    """Return pairs of valid jobs with the ``same_prefix`` or a ``nested_prefix`` in a bucket, or a ``shared_state``."""
    locations, enclosing_locations = _get_job_locations(jobs)
    return (
        salted_join(
            enclosing_locations,
            locations.withColumnRenamed("job_id", "other_job"),
            ["space", "shared"],
            ["job_id"],
        )
        .where("own <> shared OR job_id < other_job")
        .selectExpr(
            "least(job_id, other_job) AS job_a",
            "greatest(job_id, other_job) AS job_b",
            "CASE WHEN space = 'state' THEN 'shared_state' WHEN own = shared THEN 'same_prefix' "
            "ELSE 'nested_prefix' END AS kind",
            "shared",
        )
    )


def nested_jobs(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Return pairs of valid jobs where the outer job lists the inner job's folder, ``levels`` below its own."""
    descendants = find_descendant_folders(
        links, jobs.selectExpr("folder_id AS start_id").distinct()
    )
    inner = jobs.selectExpr("job_id AS inner_job", "folder_id").join(
        descendants.lookup_side(), "folder_id"
    )
    # Every job covers its own folder, and a recursive job also covers that folder's descendants.
    outer = jobs.selectExpr(
        "job_id AS outer_job",
        "folder_id AS start_id",
        "explode(if(is_recursive, array(0, 1), array(0))) AS is_below",
    )
    return (
        salted_join(
            inner.selectExpr("*", "int(depth > 0) is_below"),
            outer,
            ["start_id", "is_below"],
            ["inner_job"],
        )
        .where("outer_job <> inner_job")
        .selectExpr("outer_job", "inner_job", "depth AS levels")
    )


def compute_job_coverage(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """For each valid job, count the other jobs that cover it and that it covers, and find the nearest covering job.

    Summarises :func:`nested_jobs` without generating job pairs: jobs are pre-aggregated per folder, then
    the folders are joined.
    """
    folders = save(
        jobs.groupBy("folder_id").agg(
            F.expr("count(*) AS jobs"),
            F.expr("count_if(is_recursive) AS recursive_jobs"),
            F.expr("min(job_id) AS first_job"),
            F.expr("min(if(is_recursive, job_id, NULL)) AS first_recursive"),
        )
    )
    outer = folders.where("recursive_jobs > 0").selectExpr(
        "folder_id AS start_id", "recursive_jobs", "first_recursive"
    )
    descendants = find_descendant_folders(links, outer.select("start_id")).frame.where(
        "depth > 0"
    )
    nested = save(
        descendants.join(folders.select("folder_id", "jobs"), "folder_id").join(
            outer, "start_id"
        )
    )
    ancestor_stats = nested.groupBy("folder_id").agg(
        F.expr("sum(recursive_jobs) AS jobs_above"),
        F.expr("min(struct(depth, first_recursive)) AS nearest"),
    )
    descendant_stats = nested.groupBy(F.col("start_id").alias("folder_id")).agg(
        F.expr("sum(jobs) AS jobs_below")
    )
    remaining_jobs = (
        jobs.join(folders, "folder_id").where("job_id > first_job").groupBy("folder_id")
    )
    folder_stats = checkpoint_with_size(
        folders.join(ancestor_stats, "folder_id", "left")
        .join(descendant_stats, "folder_id", "left")
        .join(
            remaining_jobs.agg(F.expr("min(job_id) AS second_job")), "folder_id", "left"
        )
    )
    return jobs.join(folder_stats.lookup_side(), "folder_id").selectExpr(
        "job_id",
        "jobs - 1 + coalesce(jobs_above, 0) AS covered_by",
        "jobs - 1 + if(is_recursive, coalesce(jobs_below, 0), 0) AS covers",
        "coalesce(if(job_id = first_job, second_job, first_job), nearest.first_recursive) AS nearest_job",
        "if(jobs > 1, 0, nearest.depth) AS levels",
    )


def compute_job_freshness(
    configs: DataFrame, logs: DataFrame, silent_after_hours: int = 168
) -> DataFrame:
    """Return each configured job's last completion time, and its ``health`` as of the latest event of any job."""
    per_run = (
        extract_log_events(logs, ["failures"])
        .groupBy("job_id", "run_id")
        .agg(
            F.expr("max(event_time) AS last_event"),
            F.expr(
                "max(if(event = 'run_complete', event_time, NULL)) AS last_complete"
            ),
            F.expr(
                "max(if(event = 'run_complete' AND failures = 0, event_time, NULL)) AS last_clean"
            ),
        )
    )
    latest_times = [
        F.max(name).alias(name)
        for name in ("last_event", "last_complete", "last_clean")
    ]
    per_job = checkpoint(
        per_run.groupBy("job_id").agg(F.count("*").alias("runs"), *latest_times)
    )
    return (
        configs.select("job_id")
        .join(per_job, "job_id", "left")
        .withColumn("now", per_job.agg(F.max("last_event")).scalar())
        .selectExpr(
            "job_id",
            "coalesce(runs, 0) AS runs",
            "last_complete",
            "last_clean",
            f"""CASE WHEN runs IS NULL THEN 'never_ran'
                     WHEN last_complete IS NULL THEN 'never_completed'
                     WHEN unix_micros(now) - unix_micros(last_complete) > {silent_after_hours * MICROS_PER_HOUR}
                          THEN 'silent'
                     WHEN NOT last_clean <=> last_complete THEN 'failing'
                     ELSE 'healthy' END AS health""",
        )
    )
