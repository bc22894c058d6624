"""Validate a table of job options by applying the :class:`~treeferry.options.SyncOptions` rules to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.keys import normal_prefix
from treeferry.options import DEFAULTS, LIMITS, REQUIRED_OPTIONS


def validate_jobs(configs: DataFrame) -> DataFrame:
    """Fill in defaults and add ``problems`` (the names of invalid options), ``is_valid`` and ``normal_prefix``.

    A ``max_files`` of 0 means no limit and becomes null. The ``part_size_bytes`` column is optional.
    """
    if "part_size_bytes" not in configs.columns:
        configs = configs.withColumn("part_size_bytes", F.lit(None).cast("bigint"))
    defaults = {
        name: default
        for name, default in DEFAULTS.items()
        if name in configs.columns and isinstance(default, (bool, int, str))
    }
    error_conditions = {name: f"{name} IS NULL" for name in REQUIRED_OPTIONS}
    for name, (min_value, max_value) in LIMITS.items():
        error_conditions[name] = f"{name} < {min_value}" + (
            "" if max_value is None else f" OR {name} > {max_value}"
        )
    problem_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in error_conditions.items()
    )
    return (
        configs.fillna(defaults)
        .withColumns(
            {
                "problems": F.expr(f"concat_ws(',', {problem_exprs})"),
                "normal_prefix": normal_prefix(F.col("prefix")),
                "max_files": F.expr("nullif(max_files, 0)"),
            }
        )
        .withColumn("is_valid", F.expr("problems = ''"))
    )


def valid_jobs(configs: DataFrame) -> DataFrame:
    """Return the jobs that pass validation, with their defaults filled in."""
    return validate_jobs(configs).where("is_valid").drop("problems", "is_valid")
