"""Test that options are validated up front, with the same rules for a single job and a table of jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import frame, collect_sorted_tuples
from treeferry import InvalidOptions, SyncOptions
from treeferry.config import load_config, parse_config
from treeferry.operators.jobs import validate_jobs


@pytest.mark.parametrize(
    "wrong",
    [
        {"folder_id": None},
        {"page_size": 0},
        {"page_size": 1001},
        {"concurrency": 33},
        {"concurrency": "4"},
        {"chunk_size_bytes": 0},
        {"max_files": -1},
        {"dry_run": "no"},
        {"include_globs": "*.csv"},
    ],
)
def test_validation_error_names_invalid_option(wrong):
    with pytest.raises(InvalidOptions) as exc_info:
        SyncOptions(**{"folder_id": "root", "bucket": "b", **wrong})
    assert exc_info.value.problems == tuple(wrong)


def test_job_table_validation_matches_single_job_validation(spark):
    def get_validation_errors(config: dict) -> str:
        try:
            SyncOptions.from_mapping(config)
        except InvalidOptions as error:
            return ",".join(error.problems)
        return ""

    configs = generate_edge_case_tables()["sync_configs"]
    actual = collect_sorted_tuples(
        validate_jobs(frame(spark, "sync_configs", configs)), "job_id", "problems"
    )
    assert dict(actual) == {
        config["job_id"]: get_validation_errors(config) for config in configs
    }


def test_config_file_maps_to_options():
    config = load_config(str(Path(__file__).parents[1] / "examples" / "sync.yml"))
    assert config.options == SyncOptions(
        folder_id="root",
        bucket="lake-raw",
        prefix="landing/shared",
        include_globs=["*.csv", "*.json"],
        exclude_globs=["_*", ".*"],
        keep_existing=False,
        sse_mode="AES256",
        concurrency=16,
    )
    assert config.credentials_file == "/etc/treeferry/reader.json"


def test_config_requires_folder_bucket_and_supported_auth_mode():
    with pytest.raises(InvalidOptions, match="folder_id, bucket"):
        parse_config({"behavior": None})
    with pytest.raises(InvalidOptions, match="mode"):
        parse_config({"google_auth": {"mode": "password"}})
