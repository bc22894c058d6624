"""Column expressions for destination keys. Keys are plain strings: inner ``//`` and ``..`` are not normalized."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_prefix(prefix: Column) -> Column:
    """Normalize a prefix: strip leading and trailing slashes, then append one slash if it is non-empty."""
    trimmed = F.nullif(F.btrim(prefix, F.lit("/")), F.lit(""))
    return F.coalesce(F.concat(trimmed, F.lit("/")), F.lit(""))


def dest_key(
    prefix: Column, path: Column, preserve_path: Column | bool = True
) -> Column:
    """Build a destination key from the prefix and the file's path, or its basename if ``preserve_path`` is false."""
    relative_path = F.when(F.lit(preserve_path), F.ltrim(path, F.lit("/"))).otherwise(
        F.substring_index(path, "/", -1)
    )
    return F.concat(normal_prefix(prefix), relative_path)


def slash_count(key: Column) -> Column:
    """Count the slashes in a key."""
    return F.octet_length(key) - F.octet_length(F.replace(key, F.lit("/")))


def key_directory(key: Column) -> Column:
    """Return the key up to and including its last slash, or an empty string if it has no slash."""
    return F.left(key, F.length(key) - F.length(F.substring_index(key, "/", -1)))


def key_prefixes(key: Column) -> Column:
    """Return an array of the empty string and every slash-terminated prefix of a key, shortest first.

    Exploding the array turns a "key starts with prefix" condition into an equi-join.
    """

    def prefix_at_depth(depth: Column) -> Column:
        prefix = F.call_function("substring_index", key, F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    return F.transform(F.sequence(F.lit(0), slash_count(key)), prefix_at_depth)
