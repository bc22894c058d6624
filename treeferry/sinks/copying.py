"""Copying inside a task: whole files, and the three steps of a file that goes in parts."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

from pyarrow import fs
from pyspark import TaskContext

from treeferry.operators.tasks import Record, format_error
from treeferry.operators.waves import run_lanes
from treeferry.sinks.client import ObjectClient, ObjectInfo, Write
from treeferry.sinks.receipts import STATUS_STARTED, TaskReceipts
from treeferry.sources.base import BodyReader
from treeferry.sources.filesystem import open_filesystem

logger = logging.getLogger(__name__)

_STOP_CHECK_INTERVAL_SECONDS = 0.5


class SourceChanged(Exception):
    """A file was edited while its parts were copied, so they may not belong together."""


class StopSignal:
    """A file in the shared folder by which the first task to fail tells the others to stop."""

    def __init__(self, uri: str):
        self.filesystem, self.path = open_filesystem(uri)
        self.next_check = 0.0
        self.seen = False

    def send(self) -> None:
        if not self.seen:
            self.seen = True
            self.filesystem.create_dir(self.path.rpartition("/")[0])
            self.filesystem.open_output_stream(self.path).close()

    def received(self) -> bool:
        if not self.seen and time.monotonic() >= self.next_check:
            self.seen |= (
                self.filesystem.get_file_info(self.path).type != fs.FileType.NotFound
            )
            self.next_check = time.monotonic() + _STOP_CHECK_INTERVAL_SECONDS
        return self.seen


def build_writer_id(transfer: str, job_id: int, file_id: str) -> str:
    """Two jobs of one transfer can want the same key, and neither may take the other's object for its own."""
    return f"{transfer}/{job_id}/{file_id}"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _build_upload_outcome(stored: ObjectInfo) -> Record:
    return {"status": "uploaded", "bytes_copied": stored.size, "etag": stored.etag}


def _validate_length(chunks: Iterable[bytes], expected: int) -> Iterator[bytes]:
    for chunk in chunks:
        if (expected := expected - len(chunk)) < 0:
            break
        yield chunk
    if expected:
        raise SourceChanged("a part doesn't have the expected length")


@dataclass(frozen=True)
class Copier:
    """One thread's connections. Each public method takes a row and returns what it adds to it."""

    reader: BodyReader
    client: ObjectClient
    transfer: str
    receipts: TaskReceipts
    stop: StopSignal | None

    def begin(self, file: Record) -> Record:
        """Open a large file's ``upload``. One whose length the source doesn't confirm gets none, and goes whole."""
        write = self._write(file)
        cut = f"{file['body_bytes']}/{file['part_bytes']}/"
        upload = None
        earlier = file["upload"] or (self.receipts.earlier(file) or {}).get("etag")
        # An earlier attempt's parts are of use only if the file is still cut in the same way.
        if earlier and earlier.startswith(cut):
            return {"upload": earlier.removeprefix(cut)}
        if earlier:
            self._discard(write, earlier.split("/", 2)[2])
        # Whatever is wrong comes up again when the file is copied whole, and is reported then.
        with suppress(Exception):
            if not self._is_stopped() and self.reader.is_as_listed(file):
                upload = self.client.begin(write)
        if upload is not None:
            self.receipts.write(
                file
                | {
                    "status": STATUS_STARTED,
                    "etag": cut + upload,
                    "finished_at": _now(),
                }
            )
        return {"upload": upload}

    def copy(self, piece: Record) -> Record:
        """Copy a whole file, or a ``part`` unless the upload has it already. A part's tag is its ``etag``."""
        if piece["action"] == "failed":
            return self._settle(piece, lambda: {"status": "failed"})
        if piece["part"] is None and (receipt := self.receipts.earlier(piece)):
            return receipt
        if self._is_stopped():
            return {"status": "not_attempted"}
        if piece["part"] is not None:
            return self._copy_part(piece)
        sent = {"parts_sent": 1}
        return self._settle(
            piece,
            lambda: sent
            | _build_upload_outcome(
                self.client.put(self._write(piece), self._read(piece))
            ),
        )

    def complete(self, file: Record) -> Record:
        """Publish a file whose parts are all stored. Otherwise, or if that fails, discard them."""
        write, upload = self._write(file), file["upload"]

        def publish() -> Record:
            if file["part_error"] is not None:
                return self._after_failure(write, file["part_error"])
            if not self.reader.is_as_listed(file):
                raise SourceChanged("the file was edited while it was copied")
            return _build_upload_outcome(
                self.client.complete(write, upload, dict(file["tags"]))
            )

        is_cut_short = file["part_error"] is None and len(file["tags"]) < file["pieces"]
        outcome = self.receipts.earlier(file)
        outcome = outcome or (
            {"status": "not_attempted"} if is_cut_short else self._settle(file, publish)
        )
        self._discard(write, upload)
        return outcome

    def _discard(self, write: Write, upload: str) -> None:
        try:
            self.client.abort(write, upload)
        except Exception as error:
            logger.warning(
                "parts of %s may be left in upload %s: %s",
                write.key,
                upload,
                format_error(error),
            )

    def _write(self, file: Record) -> Write:
        settings = (
            dict(file["metadata"]),
            file["sse_mode"],
            file["kms_key_id"],
            file["keep_existing"],
        )
        writer = build_writer_id(self.transfer, file["job_id"], file["file_id"])
        return Write(file["bucket"], file["dest_key"], *settings, writer)

    def _read(self, piece: Record) -> Iterator[bytes]:
        """Nothing is asked of the source until the store wants the first chunk."""
        yield from self.reader.read(piece)

    def _is_stopped(self) -> bool:
        return self.stop is not None and self.stop.received()

    def _copy_part(self, piece: Record) -> Record:
        place = (self._write(piece), piece["upload"], piece["part"])
        outcome = {"started_at": _now(), "parts_sent": 0}
        try:
            if tag := self.client.stored_part(*place):
                return outcome | {"etag": tag}
            chunks = _validate_length(self._read(piece), piece["piece_bytes"])
            return outcome | {
                "etag": self.client.put_part(*place, piece["first_byte"], chunks),
                "parts_sent": 1,
            }
        except Exception as error:
            if self.stop:
                self.stop.send()
            return outcome | {"error": format_error(error)}

    def _settle(self, file: Record, attempt: Callable[[], Record]) -> Record:
        """Make the attempt that decides a file, and record its outcome before anything else happens in this lane."""
        started_at = file.get("started_at") or _now()
        try:
            outcome = attempt()
        except Exception as error:
            outcome = self._after_failure(self._write(file), format_error(error))
        if outcome["status"] == "uploaded":
            outcome = {
                "parts": file["pieces"],
                "parts_sent": file.get("pieces_sent", 0),
            } | outcome
        outcome |= {"started_at": started_at, "finished_at": _now()}
        self.receipts.write(file | outcome)
        if self.stop and outcome["status"] == "failed":
            self.stop.send()
        return outcome

    def _after_failure(self, write: Write, reason: str) -> Record:
        """What is at the key now outranks why the copy failed, just as it would have in the plan.

        It may be this very copy, which an attempt stored and died before recording.
        """
        try:
            found = self.client.head(write.bucket, write.key)
        except Exception as error:
            unreadable = f"probing the key failed: {format_error(error)}"
            return {
                "status": "failed",
                "error": f"{reason}; {unreadable}" if write.if_absent else reason,
            }
        if found is not None and found.writer == write.writer:
            return _build_upload_outcome(found)
        if found is not None and write.if_absent:
            return {"status": "skipped_exists"}
        return {"status": "failed", "error": reason}


@dataclass(frozen=True)
class CopyTask:
    """Applies one ``step`` of :class:`Copier` to a task's rows, holding at most about ``task_bytes`` of them."""

    open_reader: Callable[[], BodyReader]
    connect: Callable[[], ObjectClient]
    transfer: str
    receipts_uri: str
    stop_uri: str | None
    threads: int
    task_bytes: int

    def run(
        self, step: Callable[[Copier, Record], Record], rows: Iterator[Record]
    ) -> Iterator[Record]:
        if (first := next(rows, None)) is None:
            return
        task = f"{step.__name__}-{first['wave']}-{TaskContext.get().partitionId()}"
        receipts = TaskReceipts(*open_filesystem(f"{self.receipts_uri}/{task}"))
        own = threading.local()
        stop = StopSignal(self.stop_uri) if self.stop_uri else None

        def serve(lane: list[Record]) -> Iterator[Record]:
            if not hasattr(own, "copier"):
                own.copier = Copier(
                    self.open_reader(), self.connect(), self.transfer, receipts, stop
                )
            for row in lane:
                yield row | step(own.copier, row)

        held, cost = [], 0
        for row in chain([first], rows):
            held.append(row)
            if (cost := cost + row["cost"]) > self.task_bytes:
                yield from run_lanes(held, self.threads, serve)
                held, cost = [], 0
        yield from run_lanes(held, self.threads, serve)
