"""Plan the action for each file in a manifest before any data is copied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.items import LISTING_ORDER
from treeferry.operators.skew import split_by_key_uniqueness, with_group_aggregates
from treeferry.options import SyncOptions
from treeferry.sinks.base import Destination

_CLAIM_KEY = ("job_id", "bucket", "dest_key")
_SKIPPED_AS_UNCHANGED = "(skip_if_unchanged AND unchanged)"

# The first matching rule applies. On a key collision, the first file wins if overwriting is disabled. Otherwise
# the last file wins, since its copy would overwrite the others. There is no fallback if the winning file fails.
ACTION_EXPR = f"""
    CASE WHEN {_SKIPPED_AS_UNCHANGED} THEN 'skipped_unchanged'
         WHEN keep_existing AND head_status <> 200 THEN 'failed'
         WHEN keep_existing AND head_status = 200 THEN 'skipped_exists'
         WHEN NOT if(keep_existing, is_first, is_last) THEN 'skipped_collision'
         WHEN dry_run THEN 'dry_run'
         ELSE 'copy' END"""


def with_key_claims(
    manifest: DataFrame,
    destination: Destination | None = None,
    keep: str = "true",
    probe_if: str = "true",
    order: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Annotate each row matching ``keep`` with its position among the job's rows that share its destination key.

    Adds ``is_first`` and ``is_last`` according to ``order``, ``first_file_id``, and the destination's
    ``head_status`` for the key, which is null if the object doesn't exist or no destination is given.
    Each key is probed once, and only if it has a row matching ``keep`` and satisfies ``probe_if``.
    ``manifest`` is scanned several times.
    """
    sort_key = f"struct({', '.join(order)})"

    def probe_keys(keys: DataFrame) -> DataFrame:
        if destination is None:
            return keys.selectExpr(
                "*",
                "CAST(NULL AS INT) AS head_status",
                "CAST(NULL AS STRING) AS head_error",
            )
        return destination.probe(keys, "needs_probe").select(
            *keys.columns, "head_status", "head_error"
        )

    unique_rows, possible_duplicates = split_by_key_uniqueness(
        manifest, _CLAIM_KEY, keep
    )
    unique_claims = probe_keys(
        unique_rows.selectExpr("*", f"{probe_if} AS needs_probe")
    ).selectExpr(
        *manifest.columns,
        "true AS is_first",
        "true AS is_last",
        "file_id AS first_file_id",
        "head_status",
        "head_error",
    )
    agg_exprs = [
        F.expr(
            f"if(count(*) > 1, struct(min({sort_key}) AS first, max({sort_key}) AS last), NULL) AS claims"
        ),
        F.expr(f"bool_or({probe_if}) AS needs_probe"),
    ]
    ranked_claims = with_group_aggregates(
        possible_duplicates,
        [*_CLAIM_KEY, "concurrency"],
        agg_exprs,
        order,
        keep,
        probe_keys,
    ).selectExpr(
        *manifest.columns,
        f"coalesce(claims.first = {sort_key}, true) AS is_first",
        f"coalesce(claims.last = {sort_key}, true) AS is_last",
        "coalesce(claims.first.file_id, file_id) AS first_file_id",
        "head_status",
        "head_error",
    )
    return unique_claims.union(ranked_claims)


def choose_actions(claims: DataFrame) -> DataFrame:
    """Add ``action`` to the output of :func:`with_key_claims`, plus an ``error`` message where the probe failed."""
    error_expr = "concat('probing the key failed: ', coalesce(head_error, concat('HTTP ', head_status)))"
    return claims.selectExpr("*", f"{ACTION_EXPR} AS action").selectExpr(
        "*", f"if(action = 'failed', {error_expr}, NULL) AS error"
    )


def plan_actions(manifest: DataFrame, destination: Destination | None) -> DataFrame:
    """Add ``action`` and ``error`` to a manifest that has row options and ``unchanged``.

    Files skipped as unchanged, usually the vast majority, need no probe or additional join.
    """
    pending = with_key_claims(
        manifest,
        destination,
        keep=f"NOT {_SKIPPED_AS_UNCHANGED}",
        probe_if="keep_existing",
    )
    skipped = manifest.where(_SKIPPED_AS_UNCHANGED).selectExpr(
        "*", "'skipped_unchanged'", "CAST(NULL AS STRING)"
    )
    return (
        choose_actions(pending)
        .select(*manifest.columns, "action", "error")
        .union(skipped)
    )


def plan_copies(files: DataFrame, options: SyncOptions) -> DataFrame:
    """Build a copy plan for rows of (file_id, dest_key, modified_time, size) that don't come from a listing.

    The key is used as the path, so listing order is key order. Existing objects are overwritten
    only if ``options.keep_existing`` is false.
    """
    return files.selectExpr(
        "file_id",
        "dest_key",
        "modified_time",
        "size",
        "dest_key AS path",
        "1 AS depth",
        "'dry_run' AS action" if options.dry_run else "'copy' AS action",
        "CAST(NULL AS STRING) AS error",
    ).withColumns(options.columns())


def compare_skip_settings(manifest: DataFrame, destination: Destination) -> DataFrame:
    """Return each row's ``action`` for all four combinations of ``skip_if_unchanged`` and ``keep_existing``."""
    claims = with_key_claims(manifest, destination)
    for flag in ("skip_if_unchanged", "keep_existing"):
        claims = claims.withColumn(flag, F.expr("explode(array(true, false))"))
    return choose_actions(claims)


def skip_existing(manifest: DataFrame, destination: Destination) -> DataFrame:
    """Keep the rows whose key doesn't exist in the destination. Rows whose probe fails are also dropped."""
    return (
        with_key_claims(manifest, destination)
        .where("head_status IS NULL")
        .select(*manifest.columns)
    )


def summarize_key_claims(
    manifest: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each key's row count (``claims``), distinct ``files`` count, and first and last file in listing order."""
    sort_key = F.struct(*LISTING_ORDER)
    per_file = manifest.groupBy(*group_cols, "dest_key", "file_id").agg(
        F.count("*").alias("claims"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    return per_file.groupBy(*group_cols, "dest_key").agg(
        F.expr("sum(claims) AS claims"),
        F.expr("count(*) AS files"),
        F.expr("min(first).file_id AS first_file_id"),
        F.expr("max(last).file_id AS last_file_id"),
    )
