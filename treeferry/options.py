"""Sync job options, with their defaults and validation limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import MISSING, dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_OPTIONS = ("folder_id", "bucket")

# Inclusive (min, max) bounds for each numeric option; None means unbounded.
LIMITS = {
    "page_size": (1, 1000),
    "concurrency": (1, 32),
    "chunk_size_bytes": (1, None),
    "max_files": (0, None),
    "part_size_bytes": (1, None),
}

# Options that planning and copying read from each row, so that one plan can cover multiple jobs.
ROW_OPTIONS = {
    "job_id": "bigint",
    "bucket": "string",
    "skip_if_unchanged": "boolean",
    "keep_existing": "boolean",
    "dry_run": "boolean",
    "metadata_prefix": "string",
    "sse_mode": "string",
    "kms_key_id": "string",
    "chunk_size_bytes": "bigint",
    "part_size_bytes": "bigint",
    "concurrency": "int",
}


class InvalidOptions(ValueError):
    """Raised when validation fails, before any work starts. ``problems`` lists the invalid option names."""

    def __init__(self, problems: Sequence[str]):
        super().__init__(f"invalid options: {', '.join(problems)}")
        self.problems = tuple(problems)


@dataclass(frozen=True)
class SyncOptions:
    """File selection, destination and skip settings for a sync job, validated on construction.

    ``skip_if_unchanged`` and ``keep_existing`` are both enabled by default, so a modified file is skipped
    if its object already exists. Disable ``keep_existing`` to refresh modified files.
    """

    folder_id: str
    bucket: str
    prefix: str = ""
    is_recursive: bool = True
    preserve_path: bool = True
    include_globs: Sequence[str] = ("*",)
    exclude_globs: Sequence[str] = ()
    max_files: int | None = None
    skip_if_unchanged: bool = True
    keep_existing: bool = True
    dry_run: bool = False
    stop_on_error: bool = False
    metadata_prefix: str = "drive_"
    sse_mode: str | None = None
    kms_key_id: str | None = None
    page_size: int = 1000
    concurrency: int = 4
    chunk_size_bytes: int = 8 * 1024 * 1024
    part_size_bytes: int = 64 * 1024 * 1024
    job_id: int = 0

    def __post_init__(self):
        problems = [
            name
            for name in REQUIRED_OPTIONS
            if not isinstance(getattr(self, name), str)
        ]
        for name, (min_value, max_value) in LIMITS.items():
            value = getattr(self, name)
            if value is None and DEFAULTS[name] is None:
                continue
            if (
                not isinstance(value, int)
                or value < min_value
                or (max_value is not None and value > max_value)
            ):
                problems.append(name)
        for name, default in DEFAULTS.items():
            value = getattr(self, name)
            if isinstance(default, (bool, str)) and not isinstance(
                value, type(default)
            ):
                problems.append(name)
            if isinstance(default, tuple) and not isinstance(value, (list, tuple)):
                problems.append(name)
        if problems:
            raise InvalidOptions(problems)

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> SyncOptions:
        """Build options from a mapping, such as a row of the job table. None values fall back to the defaults."""
        overrides = {
            name: values[name] for name in DEFAULTS if values.get(name) is not None
        }
        return cls(**{name: values.get(name) for name in REQUIRED_OPTIONS}, **overrides)

    def columns(self) -> dict[str, Column]:
        """Return the ``ROW_OPTIONS`` as literal columns, which Spark can constant-fold."""
        return {
            name: F.lit(getattr(self, name)).cast(data_type)
            for name, data_type in ROW_OPTIONS.items()
        }


DEFAULTS = {
    option.name: option.default
    for option in fields(SyncOptions)
    if option.default is not MISSING
}
