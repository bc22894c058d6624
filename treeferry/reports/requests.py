"""Request traces for a run, and the load they put on the source and the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.operators.skew import with_prefix_sums
from treeferry.storage import checkpoint_with_size

_GROUP_COLUMNS = ["job_id", "kind"]


def trace_requests(pages: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per request, with its job, ``kind``, ``target``, ``page_no``, ``amount`` and timestamps.

    A ``list`` request is one page of a folder listing, numbered from 1, and its amount is the entry count. A ``copy``
    request is one attempted key, with page 0, and its amount is the bytes written: null if it failed or the key
    already existed. A multipart upload counts as one copy, from its first part until it is published.
    """
    time_columns = ("started_at", "finished_at")
    list_requests = pages.selectExpr(
        "job_id",
        "'list' AS kind",
        "folder_id AS target",
        "page_no",
        "bigint(size(entries.file_id)) AS amount",
        *time_columns,
    )
    copy_attempts = results.where("action = 'copy' AND status <> 'not_attempted'")
    return list_requests.union(
        copy_attempts.selectExpr(
            "job_id", "'copy'", "dest_key", "0", "bytes_copied", *time_columns
        )
    )


def summarise_load(requests: DataFrame) -> DataFrame:
    """Return the request count, total ``amount``, peak concurrency (``peak_open``) and timings per job and kind.

    ``request_seconds`` is the sum of request durations, and ``active_seconds`` is the time with at least one request
    in flight. If their ratio is close to ``concurrency``, that option is the job's bottleneck. A request that ends
    exactly when another starts doesn't overlap it. Requests with missing timestamps or zero duration are counted,
    but never considered in flight.
    """
    start = "unix_micros(started_at)"
    end = "unix_micros(finished_at)"
    endpoints = requests.where("started_at < finished_at").selectExpr(
        *_GROUP_COLUMNS, f"stack(2, {start}, 1L, {end}, -1L) AS (instant, step)"
    )
    # An active interval starts when the in-flight count rises from zero and ends when it returns to zero.
    active_micros = "sum(if(least(before, before + step) = 0, CAST(-step * instant AS DECIMAL(28)), 0))"
    concurrency_stats = (
        with_prefix_sums(
            checkpoint_with_size(endpoints), ["instant", "step"], "step", _GROUP_COLUMNS
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.expr("max(before + step) AS peak_open"),
            F.expr(f"double({active_micros}) / 1e6 AS active_seconds"),
        )
    )
    totals = requests.groupBy(*_GROUP_COLUMNS).agg(
        F.expr("count(*) AS requests"),
        F.expr("sum(amount) AS amount"),
        F.expr(f"sum(greatest({end} - {start}, 0)) / 1e6 AS request_seconds"),
    )
    return totals.join(concurrency_stats, _GROUP_COLUMNS, "left").fillna(
        0, ["amount", "peak_open", "active_seconds"]
    )
