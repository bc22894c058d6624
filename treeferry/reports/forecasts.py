"""Lightweight statistical models of file changes and job runs, fitted with aggregations.

Each model is fitted from counts or exact decimal sums, so predictions are deterministic regardless
of partitioning, and training takes a few passes over the data regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.times import parse_timestamp, seconds_between
from treeferry.operators.events import RUN_EVENTS, extract_log_events
from treeferry.operators.jobs import validate_jobs
from treeferry.operators.skew import with_row_numbers, with_group_aggregates
from treeferry.operators.tree import drop_folders
from treeferry.options import DEFAULTS
from treeferry.reports.runs import run_history
from treeferry.reports.scans import (
    file_scan_window,
    build_fingerprint_timeline,
    build_scan_calendar,
)
from treeferry.storage import checkpoint_with_size, save

# Smoothing priors: each file gets one pseudo-observation at this change rate, and each cell gets this many.
_PRIOR_CHANGE_RATE = 0.1
_PRIOR_CELL_EXAMPLES = 20
_RATE_TIERS = 8
_RECENT_EDIT_SECONDS = 2 * 86400

# Added to durations before the log transform, so that near-zero durations don't dominate the fit.
_MIN_DURATION_SECONDS = 0.02

# Ratio of the interquartile range to the standard deviation for a normal distribution.
_IQR_PER_STDDEV = 1.349

# Run metrics used for anomaly detection: name -> (SQL expression, minimum standard deviation).
_RUN_METRICS = {
    "files": ("ln(1 + discovered)", 0.15),
    "upload_share": ("try_divide(uploaded, handled)", 0.1),
    "failure_share": ("try_divide(failed, handled)", 0.1),
    "duration": ("if(outcome = 'unfinished', NULL, ln(1 + seconds))", 0.25),
}


@dataclass(frozen=True)
class Forecast:
    """Predictions for the held-out set, and a one-row summary of ``model_error`` and ``baseline_error``."""

    predictions: DataFrame
    errors: DataFrame


def _exact_sum(expression: str) -> str:
    return f"CAST(sum(CAST({expression} AS DECIMAL(22, 10))) AS DOUBLE)"


def forecast_changes(scans: DataFrame) -> Forecast:
    """Predict the probability that each file changes between the last two scans, holding out the last scan.

    Files are binned into cells by smoothed change rate and whether they were edited recently. The
    prediction is the smoothed fraction of training examples in that cell that changed by their next scan.
    The error metric is mean squared error, and the baseline is the best constant prediction.
    """
    scan_window = file_scan_window()
    seconds_since_edit = seconds_between(
        parse_timestamp(F.col("modified_time")), F.col("scanned_at")
    )
    rate = (F.count_if("differs").over(scan_window) + _PRIOR_CHANGE_RATE) / (
        F.count("differs").over(scan_window) + 1
    )
    examples = save(
        build_fingerprint_timeline(scans)
        .select(
            "file_id",
            rate.alias("rate"),
            F.coalesce(seconds_since_edit < _RECENT_EDIT_SECONDS, F.lit(False)).alias(
                "edited_lately"
            ),
            F.col("scanned_at").alias("known_at"),
            F.lead("scanned_at").over(scan_window).alias("scanned_at"),
            F.lead("differs").over(scan_window).alias("changed"),
        )
        .join(build_scan_calendar(drop_folders(scans)), "scanned_at")
        .selectExpr(
            "file_id",
            "rate",
            f"int(rate * {_RATE_TIERS}) AS tier",
            "edited_lately",
            "changed",
            "next_scan IS NULL AS held_out",
            "known_at = previous_scan AS adjacent",
        )
    )
    cell_keys = ["tier", "edited_lately"]
    training = examples.where("NOT held_out")
    cell_counts = training.groupBy(*cell_keys).agg(
        F.expr("count(*) AS seen"), F.expr("count_if(changed) AS hits")
    )
    predictions = (
        examples.where("held_out AND adjacent")
        # Safe to broadcast: there are at most two cells per tier.
        .join(F.broadcast(cell_counts), cell_keys, "left").selectExpr(
            "file_id",
            "changed",
            f"(coalesce(hits, 0) + {_PRIOR_CELL_EXAMPLES} * rate) / (coalesce(seen, 0) + {_PRIOR_CELL_EXAMPLES}) "
            "AS probability",
        )
    )
    errors = predictions.agg(
        F.expr("count(*) AS held_out"),
        F.expr("avg(pow(probability - int(changed), 2)) AS model_error"),
        F.expr("var_pop(int(changed)) AS baseline_error"),
    )
    return Forecast(predictions, errors)


def _get_run_durations(logs: DataFrame, configs: DataFrame) -> DataFrame:
    runs = (
        extract_log_events(logs, ["file_count"], RUN_EVENTS)
        .distinct()
        .groupBy("job_id", "run_id")
        .agg(
            F.expr("count(*) AS events"),
            F.expr(
                "max(if(event = 'discovered_files', event_time, NULL)) AS started_at"
            ),
            F.expr("max(if(event = 'run_complete', event_time, NULL)) AS completed_at"),
            F.expr("max(if(event = 'discovered_files', file_count, NULL)) AS files"),
        )
        .where("events = 2 AND completed_at >= started_at")
    )
    workers_sql = f"greatest(coalesce(concurrency, {DEFAULTS['concurrency']}), 1)"
    return (
        runs.join(configs.select("job_id", "concurrency"), "job_id", "left")
        .withColumn(
            "actual_seconds",
            seconds_between(F.col("started_at"), F.col("completed_at")),
        )
        .selectExpr(
            "job_id",
            "run_id",
            "started_at",
            "actual_seconds",
            f"ln((1 + double(greatest(files, 0))) / {workers_sql}) AS load",
            f"ln(actual_seconds + {_MIN_DURATION_SECONDS}) AS log_seconds",
        )
    )


def forecast_durations(
    logs: DataFrame, configs: DataFrame, train_before: datetime
) -> Forecast:
    """Predict the duration of each run starting at or after ``train_before``, training on the earlier runs.

    The model is a linear regression of log duration on log files per worker, plus a per-job offset
    that is shrunk towards zero for jobs with little history. The error metric is the mean absolute
    error of ln(1 + seconds), and the baseline is the median duration of the training runs.
    """
    runs = save(_get_run_durations(logs, configs))
    is_training = F.col("started_at") < F.lit(train_before)
    training = runs.where(is_training)
    moments = {
        "x": "load",
        "y": "log_seconds",
        "xx": "load * load",
        "xy": "load * log_seconds",
    }
    coefficients = (
        training.agg(
            *(
                F.expr(f"{_exact_sum(expr)} / count(*) AS {name}")
                for name, expr in moments.items()
            )
        )
        .selectExpr(
            "x", "y", "if(xx - x * x > 1e-6, (xy - x * y) / (xx - x * x), 0) AS slope"
        )
        .selectExpr("slope", "coalesce(y - slope * x, 0) AS intercept")
        .first()
    )
    fitted = F.lit(coefficients["intercept"]) + F.lit(coefficients["slope"]) * F.col(
        "load"
    )
    job_offsets = checkpoint_with_size(
        training.withColumn("residual", F.col("log_seconds") - fitted)
        .groupBy("job_id")
        .agg(F.expr(f"{_exact_sum('residual')} / (count(*) + 0.5) AS offset"))
    )
    predicted = F.exp(fitted + F.coalesce("offset", F.lit(0.0))) - _MIN_DURATION_SECONDS
    predictions = (
        runs.where(~is_training)
        .join(job_offsets.lookup_side(), "job_id", "left")
        .select(
            "job_id",
            "run_id",
            "actual_seconds",
            F.greatest(predicted, F.lit(0.0)).alias("predicted_seconds"),
        )
    )
    median = training.agg(F.percentile_approx("actual_seconds", 0.5)).scalar()
    errors = predictions.withColumn("median", median).agg(
        F.expr("count(*) AS held_out"),
        F.expr(
            "avg(abs(log1p(predicted_seconds) - log1p(actual_seconds))) AS model_error"
        ),
        F.expr("avg(abs(log1p(median) - log1p(actual_seconds))) AS baseline_error"),
    )
    return Forecast(predictions, errors)


def detect_anomalous_runs(
    logs: DataFrame, configs: DataFrame, threshold: float = 4.0, min_runs: int = 5
) -> DataFrame:
    """Return the runs that deviate from their job's baseline, one row per run and ``measure``.

    The baseline is the median and interquartile range of the job's file count, upload share, failure share
    and duration, so it is robust to outliers. ``score`` is a robust z-score: the distance from the median in
    standard deviations. Metrics with fewer than ``min_runs`` values for a job are skipped. A job's first
    logged run is expected to upload everything, so its upload share and duration are never flagged.
    """
    stack_args = ", ".join(
        f"'{name}', double({expr}), {min_std}D"
        for name, (expr, min_std) in _RUN_METRICS.items()
    )
    metrics = save(
        run_history(logs)
        .withColumn("seconds", seconds_between(F.col("started_at"), F.col("ended_at")))
        .withColumn("handled", F.expr("uploaded + other_results + failed"))
        .where("discovered IS NULL OR discovered >= 0")
        .selectExpr(
            "job_id",
            "run_id",
            "started_at",
            "handled",
            f"stack({len(_RUN_METRICS)}, {stack_args}) AS (measure, value, least_deviation)",
        )
        .where("value IS NOT NULL")
    )
    group_keys = ["job_id", "measure"]
    quartiles = [
        F.expr(
            f"max(if(position = 1 + ((group_rows - 1) * {quartile} + 2) DIV 4, value, NULL)) AS q{quartile}"
        )
        for quartile in (1, 2, 3)
    ]
    with_baseline = with_group_aggregates(
        with_row_numbers(metrics, ["value", "run_id"], group_keys),
        group_keys,
        [*quartiles, F.expr("min(started_at) AS first_start")],
        ["run_id"],
        keep=f"group_rows >= {int(min_runs)}",
    )
    # Counts and shares based on few files are inherently noisy, so they need a larger deviation to be flagged.
    sampling_noise = "0.5 / sqrt(CASE measure WHEN 'duration' THEN NULL WHEN 'files' THEN exp(q2) ELSE handled END)"
    robust_stddev = (
        f"greatest((q3 - q1) / {_IQR_PER_STDDEV}, least_deviation, {sampling_noise})"
    )
    to_original_scale = "round(if(measure LIKE '%share', {0}, expm1({0})), 6)".format
    return (
        with_baseline.withColumn("score", F.expr(f"(value - q2) / {robust_stddev}"))
        .where(F.abs("score") >= threshold)
        .where("started_at > first_start OR measure IN ('files', 'failure_share')")
        .join(
            validate_jobs(configs).select("job_id", "bucket", "normal_prefix"),
            "job_id",
            "left",
        )
        .selectExpr(
            "job_id",
            "run_id",
            "started_at",
            "measure",
            """CASE measure WHEN 'files' THEN if(value = 0, 'empty_listing', if(score > 0, 'more_files', 'fewer_files'))
                            WHEN 'upload_share' THEN if(score > 0, 'mass_upload', 'uploads_stopped')
                            WHEN 'failure_share' THEN if(score > 0, 'failure_spike', 'failures_stopped')
                            ELSE if(score > 0, 'slow', 'fast') END AS finding""",
            f"{to_original_scale('value')} AS observed",
            f"{to_original_scale('q2')} AS usual",
            "score",
            "bucket",
            "normal_prefix AS prefix",
        )
    )
