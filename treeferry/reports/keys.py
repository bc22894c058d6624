"""Pre-run checks for colliding and unsafe destination keys."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.items import LISTING_ORDER
from treeferry.functions.keys import dest_key, key_directory, key_prefixes
from treeferry.operators.planning import summarize_key_claims
from treeferry.operators.skew import split_by_key_uniqueness, with_group_aggregates
from treeferry.storage import save

MAX_KEY_BYTES = 1024

_UNSAFE_KEY_FLAGS = (
    "too_long",
    "dot_segment",
    "empty_segment",
    "control_char",
    "is_parent",
    "case_clash",
)


def find_key_collisions(files: DataFrame, prefix: str) -> DataFrame:
    """Return the keys that multiple listed rows map to, and their owners, per layout (``preserved``, ``flattened``)."""
    keys_by_layout = (
        save(files.select(*LISTING_ORDER))
        .withColumn("layout", F.expr("explode(array('preserved', 'flattened'))"))
        .withColumn(
            "dest_key",
            dest_key(F.lit(prefix), F.col("path"), F.col("layout") == "preserved"),
        )
    )
    _, collision_candidates = split_by_key_uniqueness(
        keys_by_layout, ["layout", "dest_key"]
    )
    return summarize_key_claims(collision_candidates, ["layout"]).where("claims > 1")


def find_unsafe_keys(manifest: DataFrame) -> DataFrame:
    """Return the distinct keys that are invalid or ambiguous in an object store or file system, flagged by cause."""
    keys = save(manifest.select("dest_key").distinct())
    parent_keys = (
        keys.select(key_directory(F.col("dest_key")).alias("directory"))
        .distinct()
        .select(F.explode(key_prefixes(F.col("directory"))).alias("prefix"))
        .where("prefix <> ''")
        .selectExpr(
            "left(prefix, length(prefix) - 1) AS dest_key", "true AS has_children"
        )
        .distinct()
    )
    case_folded = keys.withColumn(
        "folded",
        F.translate("dest_key", string.ascii_uppercase, string.ascii_lowercase),
    )
    unique_keys, collision_candidates = split_by_key_uniqueness(case_folded, ["folded"])
    return (
        with_group_aggregates(
            collision_candidates,
            ["folded"],
            [F.expr("count(*) > 1 AS case_clash")],
            ["dest_key"],
        )
        .unionByName(unique_keys.withColumn("case_clash", F.lit(False)))
        .join(parent_keys, "dest_key", "left")
        .withColumns(
            {
                "too_long": F.octet_length("dest_key") > MAX_KEY_BYTES,
                "dot_segment": F.col("dest_key").rlike(r"(?:\A|/)\.\.?(?:/|\z)"),
                "empty_segment": F.col("dest_key").rlike(r"/(?:/|\z)"),
                "control_char": F.col("dest_key").rlike(r"[\x00-\x1f\x7f]"),
                "is_parent": F.col("has_children").isNotNull(),
            }
        )
        .select("dest_key", *_UNSAFE_KEY_FLAGS)
        .where(" OR ".join(_UNSAFE_KEY_FLAGS))
    )
