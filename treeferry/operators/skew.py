"""Skew-resistant joins, group aggregates and row numbering for data where one key holds most of the rows.

Adaptive query execution (AQE) splits a hot key in a join of two freshly shuffled inputs. It can't do so
for a window, for a join with an aggregate on the same key, or when only the join's output is large.
These functions cover those cases.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeferry.storage import (
    SizedDataFrame,
    checkpoint_with_size,
    save,
    get_shuffle_partitions,
)

NUM_SALTS = 1024

# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a deterministic ``_salt`` by hashing the ``spread_by`` columns into ``NUM_SALTS`` buckets."""
    return df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS)))


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    spread_by: Sequence[str],
    keep: str = "true",
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add whole-group aggregates to each row matching ``keep``, as a window function would.

    Groups are pre-aggregated, and each result is replicated only for the salts present in that group,
    so small groups add no overhead. ``refine`` may filter or enrich the aggregated table (one row per
    group); dropping a group there also drops its rows. ``df`` is scanned twice.
    """
    salted = with_salt(df, spread_by)
    aggregated = (
        salted.groupBy(*group_cols)
        .agg(*agg_exprs, F.expr(f"collect_set(if({keep}, _salt, NULL)) AS _salt"))
        .where("size(_salt) > 0")
    )
    if refine is not None:
        aggregated = refine(aggregated)
    aggregated = aggregated.withColumn("_salt", F.explode("_salt"))
    return salted.where(keep).join(aggregated, [*group_cols, "_salt"]).drop("_salt")


def split_by_key_uniqueness(
    df: DataFrame, key_cols: Sequence[str], keep: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique key and possible duplicates, keeping each group together.

    When nearly all keys are unique, this avoids an expensive aggregation for them: only key hashes are
    shuffled to find duplicates. If there are too many duplicate hashes to broadcast, all rows are treated
    as possible duplicates. Groups with no row matching ``keep`` may be omitted, and the unique rows
    include only those that match it.
    """
    key_hash = F.xxhash64(*key_cols)
    duplicate_hashes = checkpoint_with_size(
        df.groupBy(key_hash.alias("_hash"))
        .agg(F.expr(f"count(*) > 1 AND bool_or({keep}) AS repeated"))
        .where("repeated")
        .select("_hash")
    )
    if not duplicate_hashes.rows:
        return df.where(keep), df.limit(0)
    if not duplicate_hashes.is_small:
        return df.limit(0), df
    hash_lookup = duplicate_hashes.lookup_side()
    join_condition = key_hash == F.col("_hash")
    return df.where(keep).join(hash_lookup, join_condition, "left_anti"), df.join(
        hash_lookup, join_condition, "left_semi"
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner equi-join on many-to-many keys, salted to distribute each key's output across many tasks."""
    salted = with_salt(left, spread_by)
    join_keys = [*on, "_salt"]
    replicated = salted.select(*join_keys).distinct().join(right, list(on))
    num_partitions = get_shuffle_partitions(left.sparkSession)
    # An explicit partition count stops AQE from coalescing small input partitions that produce large output.
    return (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated.repartition(num_partitions, *join_keys), join_keys)
        .drop("_salt")
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_rows``, the group's size.

    Rows are range-partitioned and sorted, so a large group spans many partitions. The only window
    runs over one count per partition and group. Group columns must not be null.
    """
    sorted_df = save(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .selectExpr("*", "monotonically_increasing_id() AS _row", "0 AS _whole")
    ).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    key_cols = list(group_cols) or ["_whole"]
    group_window = Window.partitionBy(*key_cols)
    preceding_rows = F.sum("rows").over(group_window.orderBy("_part")) - F.col("rows")
    offsets = checkpoint_with_size(
        sorted_df.groupBy("_part", *key_cols)
        .agg(F.expr("min(_row) AS first_row"), F.expr("count(*) AS rows"))
        .select(
            "_part",
            *key_cols,
            (preceding_rows - F.col("first_row") + 1).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    joined = sorted_df.join(offsets.lookup_side(), ["_part", *key_cols])
    return joined.selectExpr(*df.columns, "_row + _offset AS position", "group_rows")


def with_prefix_sums(
    sized_df: SizedDataFrame,
    order_by: Sequence[str],
    value_expr: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of the SQL ``value_expr`` within each group, and the group's ``total``.

    Small inputs need no shuffle. Larger inputs are range-partitioned, sorted and materialized, so rereading them
    doesn't repeat the sort, and each partition is offset by the sums of the preceding partitions. Ties in
    ``order_by`` are broken arbitrarily.
    """
    if not sized_df.is_small:
        return _range_partitioned_sums(sized_df.frame, order_by, value_expr, group_cols)
    coalesced = sized_df.frame.coalesce(1).selectExpr(
        "*", "spark_partition_id() AS _part", f"{value_expr} AS _value"
    )
    return coalesced.select(
        *sized_df.frame.columns, *_window_sums(["_part", *group_cols], order_by)
    )


def _window_sums(
    group_cols: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column]:
    group_window = Window.partitionBy(*group_cols)
    running_sum = F.sum("_value").over(
        group_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (running_sum - F.col("_value")).alias("before"), F.sum("_value").over(
        group_window
    ).alias("total")


def _range_partitioned_sums(
    df: DataFrame, order_by: Sequence[str], value_expr: str, group_cols: Sequence[str]
) -> DataFrame:
    key_cols = list(group_cols) or ["_whole"]
    range_partitioned = df.repartitionByRange(*group_cols, *order_by)
    range_partitioned = range_partitioned.selectExpr(
        "*", "spark_partition_id() AS _part", f"{value_expr} AS _value", "0 AS _whole"
    )
    # Partition by ID, since hash partitioning would give some tasks several ranges and others none.
    repartitioned = range_partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_part"
    )
    local_sums = save(
        repartitioned.withColumn(
            "_within", _window_sums(["_part", *key_cols], order_by)[0]
        )
    )
    partition_totals = local_sums.groupBy("_part", *key_cols).agg(
        F.expr("sum(_value) AS _value")
    )
    offsets = checkpoint_with_size(
        partition_totals.select("_part", *key_cols, *_window_sums(key_cols, ["_part"]))
    )
    joined = local_sums.join(offsets.lookup_side(), ["_part", *key_cols])
    return joined.selectExpr(*df.columns, "before + _within AS before", "total")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of the SQL ``value_expr``. ``order_by`` must have no ties."""
    return _range_partitioned_sums(df, order_by, value_expr, ()).selectExpr(
        *df.columns, f"before + ({value_expr}) AS {output_col}"
    )
