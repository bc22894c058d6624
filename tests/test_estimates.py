"""Test approximate and nondeterministic queries against their error bounds or holdout accuracy."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from math import log1p
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_records, run_sql, collect_sorted_tuples, utc
from treeferry.queries import (
    health,
    health_sql,
    history,
    history_sql,
    state,
    state_sql,
    syncs,
    syncs_sql,
)
from treeferry.queries.dataset import Dataset
from treeferry.reports import capacity, forecasts


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_size_percentiles_are_within_one_percent_rank_error(spark, datasets, dataset):
    exact_rows = run_sql(health_sql.SORTED_FILE_SIZES, datasets[dataset]).to_pylist()
    sizes_by_type = {row["file_type"]: row["sizes"] for row in exact_rows}
    actual = collect_records(health.size_quantiles(spark, datasets[dataset]))
    assert {row["file_type"] for row in actual} == set(sizes_by_type)
    for row in actual:
        sizes = sizes_by_type[row["file_type"]]
        assert (row["files"], row["max_size"]) == (len(sizes), sizes[-1])
        for percentile in (50, 90, 99):
            ranks = range(
                bisect_left(sizes, row[f"p{percentile}"]) + 1,
                bisect_right(sizes, row[f"p{percentile}"]) + 1,
            )
            assert any(
                abs(rank - len(sizes) * percentile / 100) <= len(sizes) / 100 + 1
                for rank in ranks
            )


def test_size_percentiles_preserve_bigint_precision_on_large_input(spark):
    base_size, num_files = 2**60 + 1, 200_000
    sizes_df = spark.range(num_files).selectExpr(
        "'video' AS mime_type", f"{base_size} + 2 * (id * 7919 % {num_files}) AS size"
    )
    (row,) = collect_records(capacity.compute_size_quantiles(sizes_df))
    for percentile in (50, 90, 99):
        rank, remainder = divmod(row[f"p{percentile}"] - base_size, 2)
        assert (
            remainder == 0
            and abs(rank - num_files * percentile / 100) <= num_files / 100
        )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_distinct_file_estimates_are_within_five_percent(spark, datasets, dataset):
    exact_rows = run_sql(
        history_sql.EXACT_DISTINCT_FILES, datasets[dataset]
    ).to_pylist()
    expected = {row.pop("event_day"): row for row in exact_rows}
    actual = {
        row.pop("event_day"): row
        for row in collect_records(
            history.distinct_files_daily(spark, datasets[dataset])
        )
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[day] == pytest.approx(counts, rel=0.05, abs=2)
        for day, counts in expected.items()
    )


def test_existence_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, datasets
):
    presence_rows = run_sql(state_sql.KEY_PRESENCE, datasets["sample"]).to_pylist()
    is_present = {row["dest_key"]: row["present"] for row in presence_rows}
    might_exist = dict(
        collect_sorted_tuples(state.existence_prefilter(spark, datasets["sample"]))
    )
    assert might_exist.keys() == is_present.keys() and all(
        might_exist[key] for key in is_present if is_present[key]
    )
    absent_keys = [key for key in is_present if not is_present[key]]
    assert sum(might_exist[key] for key in absent_keys) <= 0.02 * len(absent_keys)


def test_fail_fast_stops_parallel_tasks_after_failure(spark, datasets):
    baseline_rows = run_sql(
        syncs_sql.OUTCOMES_WITHOUT_FAIL_FAST, datasets["awkward"]
    ).to_pylist()
    baseline_by_file = {(row["file_id"], row["path"]): row for row in baseline_rows}
    actual = collect_records(syncs.fail_fast_sync(spark, datasets["awkward"]))
    assert len(actual) == len(baseline_by_file) and all(
        row["run_failed"] for row in actual
    )
    assert {"failed", "not_attempted"} <= {row["status"] for row in actual}
    for row in actual:
        expected = baseline_by_file[row["file_id"], row["path"]]
        assert row["action"] == expected["action"]
        assert row["status"] == expected["status"] or (
            row["action"],
            row["status"],
        ) == ("copy", "not_attempted")


def test_change_forecast_beats_constant_baseline_without_leaking_last_scan(
    spark, datasets
):
    scans_df = Dataset(spark, datasets["sample"])["listing_scans"]
    forecast = forecasts.forecast_changes(scans_df)
    rows = collect_records(forecast.predictions)
    brier_score = fmean((row["probability"] - row["changed"]) ** 2 for row in rows)
    assert len(rows) >= 200 and brier_score <= 0.8 * pvariance(
        [int(row["changed"]) for row in rows]
    )
    assert collect_records(forecast.errors)[0]["model_error"] == pytest.approx(
        brier_score
    )

    is_last_scan = F.col("scanned_at") == scans_df.agg(F.max("scanned_at")).scalar()
    perturbed_df = scans_df.withColumn(
        "size", F.when(is_last_scan, -1).otherwise(F.col("size"))
    ).repartition(3)
    rerun_df = forecasts.forecast_changes(perturbed_df).predictions
    assert collect_sorted_tuples(
        rerun_df, "file_id", "probability"
    ) == collect_sorted_tuples(forecast.predictions, "file_id", "probability")


def test_duration_forecast_halves_median_baseline_error(spark, datasets):
    dataset = Dataset(spark, datasets["sample"])
    forecast = forecasts.forecast_durations(
        dataset["run_logs"], dataset["sync_configs"], history.TRAIN_BEFORE
    )
    rows = collect_records(forecast.predictions)
    mean_log_error = fmean(
        abs(log1p(row["predicted_seconds"]) - log1p(row["actual_seconds"]))
        for row in rows
    )
    (metrics,) = collect_records(forecast.errors)
    assert (
        metrics["model_error"] == pytest.approx(mean_log_error)
        and mean_log_error <= metrics["baseline_error"] / 2
    )


@pytest.mark.parametrize(
    "query", [history.change_forecast, history.run_duration_forecast]
)
def test_forecasts_are_finite_and_non_negative_on_edge_case_data(
    spark, datasets, query
):
    predictions = [
        row[-1] for row in collect_sorted_tuples(query(spark, datasets["awkward"]))
    ]
    assert predictions and all(
        0 <= prediction < float("inf") for prediction in predictions
    )


def test_flags_only_injected_anomalous_runs(spark):
    rng, log_rows = random.Random(2), []
    run_overrides = {
        0: {"uploads": 40},
        12: {"uploads": 38},
        17: {"files": 0},
        21: {"failures": 25},
        25: {"seconds": 900},
    }
    for run_id in range(30):
        run = dict(
            files=40 + rng.randrange(3),
            uploads=rng.randrange(4),
            failures=1,
            seconds=rng.uniform(8, 12),
        )
        run.update(run_overrides.get(run_id, {}))
        results = [{"event": "file_failed"}] * run["failures"]
        results += [{"event": "file_result", "status": "uploaded"}] * run["uploads"]
        results = (
            results + [{"event": "file_result", "status": "skipped_unchanged"}] * 50
        )[: run["files"]]
        events = [
            {"event": "discovered_files", "count": run["files"]},
            *results,
            {"event": "run_complete"},
        ]
        for line_no, event in enumerate(events):
            timestamp = utc(2025, 1, 1) + timedelta(
                days=run_id, seconds=run["seconds"] * line_no / (len(events) - 1)
            )
            line = json.dumps({**event, "timestamp": timestamp.isoformat()})
            log_rows.append(
                {"job_id": 1, "run_id": run_id, "line_no": line_no, "line": line}
            )
    anomalies_df = forecasts.detect_anomalous_runs(
        frame(spark, "run_logs", log_rows), frame(spark, "sync_configs", [])
    )
    assert collect_sorted_tuples(anomalies_df, "run_id", "finding") == [
        (12, "mass_upload"),
        (17, "empty_listing"),
        (21, "failure_spike"),
        (25, "slow"),
    ]
