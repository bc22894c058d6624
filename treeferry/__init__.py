"""Spark jobs for incremental ingestion of a folder tree into an object store."""

import sys

from pyspark import cloudpickle

from treeferry.options import InvalidOptions, SyncOptions
from treeferry.plans.sync import SyncFailed, SyncReport, Workspace, run_sync
from treeferry.session import build_session

__all__ = [
    "InvalidOptions",
    "SyncFailed",
    "SyncOptions",
    "SyncReport",
    "Workspace",
    "build_session",
    "run_sync",
]

# Pickle this package's code by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
