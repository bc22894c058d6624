"""Utilities for storing intermediate results in the cluster's shared folder.

Nothing is stored in executor memory or on local disk, so jobs tolerate executor loss.
Syncs and streams clean up their own intermediate tables. Tables backing a DataFrame returned to
the caller are retained until the application exits; only job outputs persist after that.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
_BYTES_PER_TASK = 2 << 20
_BYTES_PER_FIELD = 16
_BYTES_PER_HASH_TABLE = 64 << 20
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)
_scratch_folders: dict[str, str] = {}
_scratch_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="treeferry-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_scratch_folder(spark: SparkSession) -> str:
    """Get or create this process's folder for intermediate tables. Hadoop deletes it on exit."""
    shared_folder = get_shared_folder(spark)
    with _scratch_lock:
        if shared_folder not in _scratch_folders:
            folder = f"{shared_folder}/treeferry/scratch-{uuid.uuid4().hex}"
            fs, hadoop_path = _resolve(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_folders[shared_folder] = folder
        return _scratch_folders[shared_folder]


def new_folder_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path in the shared folder. Set ``lasting`` to exclude it from automatic cleanup."""
    parent = (
        f"{get_shared_folder(spark)}/treeferry"
        if lasting
        else _get_scratch_folder(spark)
    )
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    if not lasting and (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On success, delete only the temporary folders allocated by :func:`new_folder_path` inside the block."""
    tracked_folders: list[str] = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
    for folder in tracked_folders:
        fs, hadoop_path = _resolve(spark, folder)
        fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI with the scheme Spark would use, so tasks can open it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a Hadoop glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or []
    }


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file unless it already exists. Return whether it was created."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve(spark, path)
    return not fs.exists(hadoop_path) and fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    )


def save(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table, by default in the shared folder, and read it back.

    Use this to materialize a result that is reused or whose computation has side effects. Downstream
    reads benefit from column pruning, and Spark gets accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = path or new_folder_path(spark, "table")
    if partition_by:
        rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
            path
        )
    else:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * _BYTE_UNITS[unit]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its measured row count and size in bytes, which Spark only estimates."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def __add__(self, other: SizedDataFrame) -> SizedDataFrame:
        return SizedDataFrame(
            self.frame.union(other.frame),
            self.rows + other.rows,
            self.size_bytes + other.size_bytes,
        )

    def select(self, *expressions: str) -> SizedDataFrame:
        """Select and optionally rename columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def lookup_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, otherwise unhinted for a shuffle join."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def build_side(self) -> DataFrame:
        """Return the DataFrame hinted as the build side of an inner join with file contents.

        The hint ensures the contents are never broadcast and rarely sorted. They can compress so well
        that their on-disk size falls below the broadcast threshold.
        """
        if self.is_small:
            return F.broadcast(self.frame)
        fits_in_memory = (
            self.size_bytes
            <= get_shuffle_partitions(self.frame.sparkSession) * _BYTES_PER_HASH_TABLE
        )
        return self.frame.hint("shuffle_hash" if fits_in_memory else "merge")

    def compacted(self) -> DataFrame:
        """Coalesce the DataFrame to a partition count based on its measured size."""
        return self.frame.coalesce(1 + self.size_bytes // _BYTES_PER_TASK)


def _size_metric(rows: DataFrame, condition: str, name: str) -> Column:
    """Build an aggregate expression for the count and total bytes of the rows matching ``condition``."""
    size_exprs = [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    row_size = " + ".join([*size_exprs, str(_BYTES_PER_FIELD * len(rows.columns))])
    return F.expr(
        f"array(count_if({condition}), coalesce(sum(if({condition}, {row_size}, 0)), 0)) AS {name}"
    )


def measure(rows: DataFrame) -> SizedDataFrame:
    """Measure the row count and size of a DataFrame that is cheap to rescan, such as a saved table."""
    observation = Observation()
    rows.observe(observation, _size_metric(rows, "true", "size")).write.format(
        "noop"
    ).mode("append").save()
    return SizedDataFrame(rows, *observation.get["size"])


def checkpoint_subsets(
    rows: DataFrame, as_table: bool = False, **conditions: str
) -> dict[str, SizedDataFrame]:
    """Checkpoint ``rows`` and, in the same pass, measure the subset matching each SQL condition.

    A regular checkpoint is faster for small inputs. ``as_table`` writes Parquet instead, which is faster
    to read and also resets Spark's size estimate. Each self-join squares that estimate, so a long loop
    of regular checkpoints would eventually be dominated by big-integer multiplication.
    """
    observation = Observation()
    metrics = [
        _size_metric(rows, condition, name) for name, condition in conditions.items()
    ]
    saved_df = (save if as_table else checkpoint)(rows.observe(observation, *metrics))
    sizes = observation.get
    return {
        name: SizedDataFrame(saved_df.where(condition), *sizes[name])
        for name, condition in conditions.items()
    }


def checkpoint_with_size(rows: DataFrame) -> SizedDataFrame:
    """Checkpoint ``rows`` and measure its size in the same pass."""
    return checkpoint_subsets(rows, everything="true")["everything"]
