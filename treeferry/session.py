"""SparkSession factory with the default configuration for treeferry jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Data can be heavily skewed by folder, job or bucket: split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # A sync generates a few hundred small classes, and the tree traversal reuses its classes on every iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Speculative execution of a transfer task would duplicate its remote requests.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("treeferry").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
