"""A progress log for a transfer, to which tasks write a receipt as each file finishes.

A retried task or resumed run uses it to find the objects this transfer has already stored and the multipart
uploads it has started. It also shows progress after a crash: a lane blocks until its receipt is in a closed file,
so only in-flight copies can be missing, even on file systems where unclosed files never become visible.
"""

from __future__ import annotations

import json
import threading
import uuid
from datetime import datetime

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.operators.tasks import Record
from treeferry.sinks.base import OUTCOME_COLUMNS, OUTCOME_SCHEMA
from treeferry.sources.filesystem import list_directory, read_chunks, write_chunks
from treeferry.storage import exists

RECEIPT_KEY = ("job_id", "file_id", "path", "dest_key")
# Receipt status of an in-progress multipart upload. The receipt's etag holds the upload ID.
STATUS_STARTED = "begun"

_SCHEMA = f"job_id BIGINT, file_id STRING, path STRING, dest_key STRING, error STRING, {OUTCOME_SCHEMA}"
_TIMESTAMP_COLUMNS = ("started_at", "finished_at")
_SEGMENT_BYTES = 256 << 10
_APPENDABLE_FILESYSTEMS = ("local", "hdfs")
_RECEIPT_FIELDS = (*RECEIPT_KEY, "error", *OUTCOME_COLUMNS)
_ENCODER = json.JSONEncoder(default=datetime.isoformat)


def _get_receipt_key(file: Record) -> tuple:
    return tuple(file[name] for name in RECEIPT_KEY)


class TaskReceipts:
    """Thread-safe writer for one task's receipts, stored as JSON Lines in ``folder``.

    Uses group commit: receipts that arrive during a write are flushed together by the next one. They are appended
    to the task's current segment file or, if the file system can't append, the segment is rewritten in one request.
    """

    def __init__(self, filesystem: fs.FileSystem, folder: str):
        self.filesystem, self.folder = filesystem, folder
        self._earlier = self._read_earlier()
        self._queue_lock = threading.Lock()
        self._commit_lock = threading.Lock()
        self._waiting: list[bytes] = []
        self._queued = self._committed = 0
        self._can_append = filesystem.type_name in _APPENDABLE_FILESYSTEMS
        self._segment = bytearray()
        self._segment_path = ""

    def _read_earlier(self) -> dict[tuple, Record]:
        if self.filesystem.get_file_info(self.folder).type == fs.FileType.NotFound:
            return {}
        outcomes = {}
        for entry in list_directory(self.filesystem, self.folder):
            # Skip the text after the last newline: it is either empty or a line truncated by a crash.
            for line in b"".join(
                read_chunks(self.filesystem, entry.path, _SEGMENT_BYTES)
            ).split(b"\n")[:-1]:
                if (receipt := json.loads(line))["status"] in (
                    "uploaded",
                    STATUS_STARTED,
                ):
                    timestamps = {
                        name: datetime.fromisoformat(receipt[name])
                        for name in _TIMESTAMP_COLUMNS
                        if receipt[name]
                    }
                    outcomes[_get_receipt_key(receipt)] = {
                        name: receipt[name] for name in OUTCOME_COLUMNS
                    } | timestamps
        return outcomes

    def earlier(self, file: Record) -> Record | None:
        """Return the outcome from a previous task attempt that stored the file or started its upload, if any."""
        return self._earlier.get(_get_receipt_key(file)) if self._earlier else None

    def write(self, file: Record) -> None:
        """Write the file's receipt, blocking until it is durable."""
        line = f"{_ENCODER.encode({name: file.get(name) for name in _RECEIPT_FIELDS})}\n".encode()
        with self._queue_lock:
            self._waiting.append(line)
            self._queued = sequence_number = self._queued + 1
        with self._commit_lock:
            if self._committed < sequence_number:
                with self._queue_lock:
                    pending_lines = list(self._waiting)
                self._commit(b"".join(pending_lines))
                with self._queue_lock:
                    del self._waiting[: len(pending_lines)]
                self._committed += len(pending_lines)

    def _commit(self, lines: bytes) -> None:
        # A failed write may leave a partial line, so reset first to make the next commit start a new segment.
        segment, self._segment = self._segment, bytearray()
        if not 0 < len(segment) < _SEGMENT_BYTES:
            self.filesystem.create_dir(self.folder)
            segment, self._segment_path = (
                bytearray(),
                f"{self.folder}/{uuid.uuid4().hex}.jsonl",
            )
        should_append = bool(segment) and self._can_append
        segment += lines
        if self._can_append:
            write_chunks(self.filesystem, self._segment_path, [lines], should_append)
        else:
            with self.filesystem.open_output_stream(self._segment_path) as stream:
                stream.write(bytes(segment))
        self._segment = segment


def read_receipts(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return one receipt per file: its successful upload, or else its latest. Return None if nothing was recorded."""
    if not exists(spark, folder):
        return None
    receipts = (
        spark.read.schema(_SCHEMA)
        .option("recursiveFileLookup", "true")
        .json(folder, mode="DROPMALFORMED")
    )
    best_receipt_expr = f"max(struct(status = 'uploaded', finished_at, error, {', '.join(OUTCOME_COLUMNS[:-1])})) AS best"
    return (
        receipts.where("finished_at IS NOT NULL")
        .groupBy(*RECEIPT_KEY)
        .agg(F.expr(best_receipt_expr))
        .select(*RECEIPT_KEY, *(f"best.{name}" for name in ("error", *OUTCOME_COLUMNS)))
    )
