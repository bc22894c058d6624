"""Access to a deployment's tables, and the options of its main sync."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from treeferry.functions.items import ROOT_ID
from treeferry.operators.jobs import valid_jobs
from treeferry.operators.manifest import build_job_manifest
from treeferry.operators.tree import catalog_links
from treeferry.options import SyncOptions
from treeferry.plans.sync import Workspace
from treeferry.sinks.folder import FolderStore
from treeferry.sinks.table_store import TableStore
from treeferry.sources.table_source import TableSource
from treeferry.sources.tables import read_table, stream_table
from treeferry.storage import new_folder_path, save

# The full-tree sync that the sync_state and upload_receipts tables belong to.
MAIN_SYNC = SyncOptions(folder_id=ROOT_ID, bucket="lake-raw", prefix="raw/drive/")


class Dataset:
    """Read-only input tables under ``data_dir``, plus a new ``output`` directory for a single query's writes."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    @cached_property
    def output(self) -> str:
        return new_folder_path(self.spark, "output", lasting=True)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to the output directory and read it back."""
        return save(df, f"{self.output}/{name}")

    def links(self) -> DataFrame:
        return catalog_links(self["source_catalog"])

    def jobs(self) -> DataFrame:
        return valid_jobs(self["sync_configs"])

    def manifest(self, options: SyncOptions = MAIN_SYNC) -> DataFrame:
        return build_job_manifest(self.links(), options)

    def source(self) -> TableSource:
        return TableSource(self["source_catalog"], self["file_bodies"])

    def table_store(self, empty: bool = False) -> TableStore:
        """Return a table-backed destination, seeded from ``dest_objects`` unless ``empty`` is set."""
        return TableStore(
            self.spark,
            f"{self.output}/objects",
            None if empty else self["dest_objects"],
        )

    def folder_store(self, empty: bool = False, throttled: bool = True) -> FolderStore:
        """Return a destination like :meth:`table_store` that stores one file per object."""
        inventory = None if empty else self["dest_objects"]
        return FolderStore(
            self.spark, f"{self.output}/objects", False, inventory, throttled
        )

    def workspace(self, empty: bool = False) -> Workspace:
        """Return a workspace whose state is seeded from ``sync_state`` unless ``empty`` is set."""
        return Workspace(
            self.spark,
            f"{self.output}/workspace",
            None if empty else self["sync_state"],
        )
