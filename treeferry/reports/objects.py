"""Reports on destination objects, computed from an inventory with one row per object."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from treeferry.functions.items import get_provenance_value
from treeferry.functions.keys import key_directory, key_prefixes
from treeferry.functions.text import with_column_evaluated_once
from treeferry.functions.times import parse_timestamp, seconds_between, to_utc_date
from treeferry.operators.skew import with_row_numbers
from treeferry.options import DEFAULTS
from treeferry.storage import checkpoint_with_size, save

# Leading hex digits of a key's hash that form its ``band``. Each bucket is sampled in 16 ** 3 independent bands.
_HASH_PREFIX_DIGITS = 3


def _group_by_directory(objects: DataFrame, *columns: str) -> GroupedData:
    return objects.groupBy(
        "bucket", key_directory(F.col("dest_key")).alias("directory"), *columns
    )


def compute_prefix_usage(objects: DataFrame) -> DataFrame:
    """Return the object count, total bytes and latest write time under every prefix of every bucket.

    Objects are pre-aggregated per directory, so only directory rows are exploded by prefix.
    """
    directory_totals = _group_by_directory(objects).agg(
        F.expr("count(*) AS objects"),
        F.expr("sum(size) AS total_bytes"),
        F.expr("max(last_modified) AS newest"),
    )
    return (
        directory_totals.select(
            "*", F.posexplode(key_prefixes(F.col("directory"))).alias("depth", "prefix")
        )
        .groupBy("bucket", "prefix", "depth")
        .agg(
            F.expr("sum(objects) AS objects"),
            F.expr("sum(if(prefix = directory, objects, 0)) AS direct_objects"),
            F.expr("sum(total_bytes) AS total_bytes"),
            F.expr("max(newest) AS newest"),
        )
    )


def audit_encryption(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """For each valid job that requires encryption, count the non-compliant objects under its prefix.

    Objects are pre-aggregated by prefix, SSE mode and KMS key, and each job joins to one total per
    grouping level. Jobs that share a prefix therefore don't cause join fan-out.
    """
    encrypted_jobs = jobs.where("sse_mode IS NOT NULL").selectExpr(
        "job_id", "bucket", "normal_prefix AS prefix", "sse_mode", "kms_key_id"
    )
    join_keys = ["bucket", "prefix"]
    aggregates = (
        F.expr("count(*) AS objects"),
        F.expr("count_if(head_status = 200) AS readable"),
        F.expr("sum(if(head_status = 200, size, 0)) AS bytes"),
    )
    totals = save(
        _group_by_directory(objects, "sse_mode", "kms_key_id")
        .agg(*aggregates)
        .withColumn("prefix", F.explode(key_prefixes(F.col("directory"))))
        .join(encrypted_jobs.select(*join_keys).distinct(), join_keys, "left_semi")
        .groupingSets(
            [
                join_keys,
                [*join_keys, "sse_mode"],
                [*join_keys, "sse_mode", "kms_key_id"],
            ],
            *join_keys,
            "sse_mode",
            "kms_key_id",
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("objects", "readable", "bytes")),
            F.grouping_id().alias("level"),
        )
    )
    audited = encrypted_jobs
    for level, name, extra_keys in [
        (3, "any", []),
        (1, "mode", ["sse_mode"]),
        (0, "key", ["sse_mode", "kms_key_id"]),
    ]:
        level_totals = totals.where(f"level = {level}").selectExpr(
            *join_keys,
            *extra_keys,
            f"objects AS {name}_objects",
            f"readable AS {name}_readable",
            f"bytes AS {name}_bytes",
        )
        audited = audited.join(level_totals, [*join_keys, *extra_keys], "left")
    return audited.fillna(0).selectExpr(
        "job_id",
        "any_objects AS objects",
        "any_objects - any_readable AS unreadable",
        "any_readable - mode_readable AS wrong_mode",
        "if(kms_key_id IS NULL, 0, mode_readable - key_readable) AS wrong_key",
        "any_bytes - if(kms_key_id IS NULL, mode_bytes, key_bytes) AS bytes_to_rewrite",
    )


def compute_sync_lag(
    objects: DataFrame, metadata_prefix: str = DEFAULTS["metadata_prefix"]
) -> DataFrame:
    """Return the exact median, p95 and maximum lag from source edit to upload, per bucket and UTC upload month."""
    edited_at = parse_timestamp(
        get_provenance_value(F.col("metadata"), metadata_prefix, "modified_time")
    )
    lags = (
        with_column_evaluated_once(
            objects.where("head_status = 200"),
            "lag",
            seconds_between(edited_at, F.col("last_modified")),
        )
        .where("lag IS NOT NULL")
        .select(
            "bucket",
            F.trunc(to_utc_date(F.col("last_modified")), "month").alias("landed_month"),
            "lag",
            # Tiebreaker, so that rows with equal lag can be spread across partitions.
            F.xxhash64("dest_key").alias("tie"),
        )
    )
    return (
        with_row_numbers(lags, ["lag", "tie"], ["bucket", "landed_month"])
        .groupBy("bucket", "landed_month")
        .agg(
            F.expr("count(*) AS objects"),
            F.expr(
                "max(if(position = (group_rows + 1) DIV 2, lag, NULL)) AS median_seconds"
            ),
            F.expr(
                "max(if(position = (95 * group_rows + 99) DIV 100, lag, NULL)) AS p95_seconds"
            ),
            F.expr("max(lag) AS max_seconds"),
            F.expr("count_if(lag > 86400) AS over_one_day"),
        )
    )


def sample_objects(objects: DataFrame, sampling_ratio: int = 50) -> DataFrame:
    """Deterministically sample one in ``sampling_ratio`` readable objects from each bucket, rounding up.

    The sample is the objects whose keys have the lowest SHA-256 hashes. A histogram of hash prefixes
    identifies the bands that contain it, so the other bands are never sorted.
    """
    hashed = objects.where("head_status = 200").selectExpr(
        "bucket", "dest_key", "size", "etag", "sha2(dest_key, 256) AS digest"
    )
    hashed = hashed.withColumn("band", F.substring("digest", 1, _HASH_PREFIX_DIGITS))
    bucket_window = Window.partitionBy("bucket")
    sampled_bands = checkpoint_with_size(
        hashed.groupBy("bucket", "band")
        .count()
        .select(
            "bucket",
            "band",
            (F.sum("count").over(bucket_window.orderBy("band")) - F.col("count")).alias(
                "before"
            ),
            F.sum("count").over(bucket_window).alias("bucket_objects"),
        )
        .withColumn(
            "kept", F.expr(f"(bucket_objects - 1) DIV {int(sampling_ratio)} + 1")
        )
        .where("before < kept")
    )
    return (
        hashed.join(sampled_bands.lookup_side(), ["bucket", "band"])
        .withColumn(
            "in_band",
            F.row_number().over(Window.partitionBy("bucket", "band").orderBy("digest")),
        )
        .where("before + in_band <= kept")
        .selectExpr(
            "bucket",
            "dest_key",
            "size",
            "etag",
            "bucket_objects",
            "bucket_objects / kept AS weight",
        )
    )
