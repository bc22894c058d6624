"""An append-only table with atomic batch commits on any Hadoop file system.

Each write goes to a new folder, which becomes visible only once a numbered record under ``commits`` references it.
Readers see a consistent snapshot, interrupted writes are ignored, and no data is overwritten. A write may have
a label, such as a run name, which makes it idempotent. Writes never list the existing batches, so their cost
doesn't grow with the number of batches.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from treeferry.storage import (
    exists,
    write_text_if_absent,
    read_text,
    temporary_tables,
    write_text,
)

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_BATCH_NUMBER = r"bigint(regexp_extract(_metadata.file_path, '/(\\d+)\\.[^/]+(/_bucket=\\d+)?/[^/]+$', 1)) AS batch_no"


class ConcurrentWrite(RuntimeError):
    """Raised when another writer commits first. The conflicting batch is not committed."""


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


@dataclass(frozen=True)
class Batch:
    """A single write to the table at the path ``table``. ``facts`` holds the writer's commit metadata."""

    table: str
    number: int
    label: str
    attempt: str
    facts: Mapping = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.number:010d}.{self.label}.{self.attempt}"

    @property
    def path(self) -> str:
        return f"{self.table}/{self.folder}"


class BatchLog:
    """A table made up of the committed batches under ``path``, numbered consecutively from 1."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._newest_seen = 0

    def _record_path(self, batch_number: int) -> str:
        return f"{self.path}/commits/{batch_number:010d}.json"

    def _label_path(self, label: str) -> str:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        return f"{self.path}/labels/{label}"

    def batch(self, batch_number: int) -> Batch | None:
        """Return the committed batch with this number, if any."""
        record = (
            read_text(self.spark, self._record_path(batch_number))
            if batch_number > 0
            else None
        )
        return (
            None
            if record is None
            else Batch(self.path, batch_number, **json.loads(record))
        )

    def newest_number(self) -> int:
        """Return the latest batch number, using exponential search from the last one this instance has seen."""
        step, is_growing = 1, True
        while step:
            if exists(self.spark, self._record_path(self._newest_seen + step)):
                self._newest_seen += step
            else:
                is_growing = False
            step = 2 * step if is_growing else step // 2
        return self._newest_seen

    def newest_first(self) -> Iterator[Batch]:
        """Iterate over the committed batches, newest first, reading commit records lazily."""
        return map(self.batch, range(self.newest_number(), 0, -1))

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        return list(self.newest_first())[::-1]

    def find(self, label: str) -> Batch | None:
        """Return the committed batch with this label, if any."""
        batch_number = read_text(self.spark, self._label_path(label))
        # A write that crashed just before committing leaves a stale number that another batch may have reused.
        batch = self.batch(int(batch_number or 0))
        return batch if batch and batch.label == label else None

    def begin(self, label: str | None = None) -> Batch:
        """Start the next batch. Data written to its path isn't visible until it is passed to :meth:`commit`."""
        attempt_id = uuid.uuid4().hex[:12]
        return Batch(
            self.path, self.newest_number() + 1, label or attempt_id, attempt_id
        )

    def commit(self, batch: Batch, **facts) -> Batch:
        """Commit a batch returned by :meth:`begin`, or raise :class:`ConcurrentWrite`."""
        record_path = self._record_path(batch.number)
        if not exists(self.spark, record_path):
            write_text(self.spark, self._label_path(batch.label), str(batch.number))
            record = json.dumps(
                {"label": batch.label, "attempt": batch.attempt, "facts": facts}
            )
            if write_text_if_absent(self.spark, record_path, record):
                return replace(batch, facts=facts)
        raise ConcurrentWrite(
            f"batch {batch.number} of {self.path} was published by another writer"
        )

    def append(self, rows: DataFrame, label: str | None = None, **facts) -> Batch:
        """Commit ``rows`` as the next batch, unless a batch with this label is already committed."""
        if label and (existing_batch := self.find(label)):
            return existing_batch
        batch = self.begin(label)
        rows.write.format(self.file_format).save(batch.path)
        return self.commit(batch, **facts)

    @contextmanager
    def appending(self, rows: DataFrame, label: str) -> Iterator[None]:
        """Like :meth:`append`, but write ``rows`` in the background and commit only if the ``with`` block succeeds."""
        if self.find(label):
            yield
            return
        batch = self.begin(label)
        write_fn = rows.write.format(self.file_format).save
        with ThreadPoolExecutor(1) as pool:
            write_future = pool.submit(
                inheritable_thread_target(self.spark)(write_fn), batch.path
            )
            yield
        write_future.result()
        self.commit(batch)

    def once(self, label: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the rows committed under ``label``, computing and appending them first if there is no such batch.

        Any intermediate tables that ``compute`` saves are temporary.
        """
        batch = self.find(label)
        if batch is not None:
            return self.read([batch])
        with temporary_tables(self.spark):
            rows = compute()
            return self._load([self.append(rows, label).path], rows.schema)

    def read(
        self, batches: Sequence[Batch] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all of them by default. ``numbered`` adds a ``batch_no`` column."""
        return self._read_folders(
            [batch.path for batch in (self.batches() if batches is None else batches)],
            numbered,
        )

    def _read_folders(self, folders: list[str], numbered: bool) -> DataFrame:
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been published under {self.path}")
            return create_empty_df(
                self.spark, self.schema + (", batch_no BIGINT" if numbered else "")
            )
        rows = self._load(folders, self.schema)
        return rows.selectExpr("*", _BATCH_NUMBER) if numbered else rows

    def _load(self, folders: list[str], schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read.format(self.file_format).option(
            "recursiveFileLookup", "true"
        )
        return (reader if schema is None else reader.schema(schema)).load(folders)
