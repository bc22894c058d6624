from __future__ import annotations

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import sample_dir, session_settings, start_session, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--every-dataset",
        action="store_true",
        help="compare every job with its SQL on every dataset",
    )


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the realistic sample, edge-case and empty datasets, keyed by name."""
    root = tmp_path_factory.mktemp("datasets")
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_tables(root / "awkward", generate_edge_case_tables()),
        "empty": write_tables(root / "empty", {}),
    }


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
