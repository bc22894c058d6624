"""An object store backed by a file system that is accessible from every executor."""

from __future__ import annotations

import fcntl
import hashlib
import json
import os
import time
import unicodedata
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from itertools import count, islice

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from treeferry.operators.tasks import Record, map_records
from treeferry.sinks.client import ObjectExists, ObjectInfo, PartLimits, Write
from treeferry.sinks.client_store import ClientStore
from treeferry.sources.filesystem import (
    get_file_size,
    list_names,
    open_filesystem,
    read_chunks,
    write_chunks,
)
from treeferry.storage import qualify_path, get_shuffle_partitions

_INTERNAL_DIR = ".treeferry"
_NUM_SHARDS = 256
_MAX_PARTS = 1_000_000
# Abandon a directory listing after reading this many names per key being looked up.
_MAX_LISTED_NAMES_PER_KEY = 1000
# Typical file system limits on file name and path length, in bytes.
_MOST_NAME_BYTES, _MOST_PATH_BYTES = 255, 4095
_READ_SIZE = 8 << 20
# A single write up to this size appears atomic to readers.
_PAGE_BYTES = 4096
_READ_BACK_SCHEMA = (
    "bucket STRING, dest_key STRING, stored_bytes BIGINT, sha256 STRING, etag STRING, written_micros BIGINT, "
    "metadata MAP<STRING, STRING>, sse_mode STRING, kms_key_id STRING"
)


def _is_valid_path(path: str) -> bool:
    encoded_path = path.encode()
    longest_name_bytes = max(map(len, encoded_path.split(b"/")))
    return (
        b"\0" not in encoded_path
        and len(encoded_path) <= _MOST_PATH_BYTES
        and longest_name_bytes <= _MOST_NAME_BYTES
    )


def _normalize_name(name: str) -> str:
    """Normalize case and Unicode form, since some file systems ignore those differences in names."""
    return unicodedata.normalize("NFC", name).casefold()


class FolderClient:
    """Writes each object to a temporary file and renames it, so readers never see a partial object.

    With ``plain_paths``, an object is stored at ``root/bucket/key``, and a key that isn't a safe relative
    path is rejected. Otherwise, files are named by hash and any string is a valid key. In both modes a small
    JSON sidecar file holds the object's key, ETag, metadata and encryption settings.

    The sidecar is written first and references the staged data file. While that file exists, the previous
    metadata still applies, so a single rename commits the data and its metadata together.

    On a mounted file system, a lock serializes writers of the same key, a conditional write is a hard link that
    fails if the target exists, and parts are written at their offsets in one staged file. Other file systems don't
    support multipart uploads, and conditional writes only check for the key just before the rename.
    """

    def __init__(self, root_uri: str, plain_paths: bool):
        self.filesystem, self.root = open_filesystem(root_uri)
        self.plain_paths = plain_paths
        self.is_mounted = isinstance(self.filesystem, fs.LocalFileSystem)
        self.known_folders: set[str] = set()
        self.name = uuid.uuid4().hex
        self.numbers = count()

    def paths(self, bucket: str, key: str) -> tuple[str, str]:
        """Return the paths of an object's data file and sidecar file."""
        digest = hashlib.sha256(f"{len(bucket)}:{bucket}{key}".encode()).hexdigest()
        hashed_path = f"{self.root}/{_INTERNAL_DIR}/{digest[:2]}/{digest}"
        if not self.plain_paths:
            return f"{hashed_path}.body", f"{hashed_path}.json"
        if (
            "/" in bucket
            or bucket == _INTERNAL_DIR
            or {"", ".", ".."} & {bucket, *key.split("/")}
        ):
            raise ValueError(f"not a safe relative path: {bucket}/{key}")
        return f"{self.root}/{bucket}/{key}", f"{hashed_path}.json"

    def _make_parent(self, path: str) -> None:
        folder = path.rpartition("/")[0]
        if folder not in self.known_folders:
            self.filesystem.create_dir(folder)
            self.known_folders.add(folder)

    def _is_file(self, path: str) -> bool:
        return get_file_size(self.filesystem, path) is not None

    def _write_temporary(self, chunks: Iterable[bytes], base_path: str) -> str:
        temp_path = f"{base_path}.{self.name}-{next(self.numbers)}.part"
        self._make_parent(temp_path)
        try:
            write_chunks(self.filesystem, temp_path, chunks)
        except Exception:
            with suppress(FileNotFoundError):
                self.filesystem.delete_file(temp_path)
            raise
        return temp_path

    def _stage(self, chunks: Iterable[bytes], base_path: str) -> tuple[str, int, str]:
        """Write a temporary file, and return its path, size and ETag."""
        size, digest = 0, hashlib.md5(usedforsecurity=False)

        def hash_and_count(chunk: bytes) -> bytes:
            nonlocal size
            digest.update(chunk)
            size += len(chunk)
            return chunk

        temp_path = self._write_temporary(map(hash_and_count, chunks), base_path)
        return temp_path, size, f'"{digest.hexdigest()}"'

    def _description(self, path: str) -> dict:
        """Return the committed object's sidecar metadata, or an empty dict if this store hasn't committed the object."""
        if not get_file_size(self.filesystem, path):
            return {}
        sidecar = json.loads(b"".join(read_chunks(self.filesystem, path, _READ_SIZE)))
        staged_path = sidecar.pop("staged", None)
        previous = sidecar.pop("previous", {})
        return (
            previous
            if staged_path and self._is_pending(f"{self.root}/{staged_path}")
            else sidecar
        )

    def _is_pending(self, staged_path: str) -> bool:
        if not self.is_mounted:
            return self._is_file(staged_path)
        with suppress(FileNotFoundError):
            return os.stat(staged_path).st_nlink == 1
        return False

    def _write_whole(self, path: str, text: str) -> None:
        self.filesystem.move(self._write_temporary([text.encode()], path), path)

    def _write_first(self, path: str, text: str) -> bool:
        """Try to create a small file directly at its final path, saving two directory updates. Return True on success."""
        if not self.is_mounted or len(content := text.encode()) > _PAGE_BYTES:
            return False
        try:
            fd = os.open(path, os.O_WRONLY | os.O_CREAT | os.O_EXCL, 0o666)
        except FileExistsError:
            return False
        try:
            return os.write(fd, content) == len(content)
        finally:
            os.close(fd)

    def head(self, bucket: str, key: str) -> ObjectInfo | None:
        body_path, sidecar_path = self.paths(bucket, key)
        if (size := get_file_size(self.filesystem, body_path)) is None:
            return None
        sidecar = self._description(sidecar_path)
        return ObjectInfo(
            sidecar.get("etag"),
            size,
            sidecar.get("metadata", {}),
            sidecar.get("writer"),
        )

    def find_absent(self, bucket: str, keys: Sequence[str]) -> Iterator[str]:
        """Find absent keys by listing directories shared by multiple keys. Invalid paths are skipped and fail later."""
        keys_by_folder = defaultdict(list)
        for key in keys:
            with suppress(ValueError):
                if _is_valid_path(path := self.paths(bucket, key)[0]):
                    folder, _, name = path.rpartition("/")
                    keys_by_folder[folder].append((_normalize_name(name), key))
        for folder, candidates in keys_by_folder.items():
            if len(candidates) > 1:
                names = map(_normalize_name, list_names(self.filesystem, folder))
                existing = {name for name, _ in candidates}.intersection(
                    islice(names, _MAX_LISTED_NAMES_PER_KEY * len(candidates))
                )
                if next(names, None) is None:
                    yield from (key for name, key in candidates if name not in existing)

    @contextmanager
    def _turn(self, sidecar_path: str) -> Iterator[None]:
        """Hold an exclusive write lock on the key's shard (mounted file systems only). It is released on process exit."""
        if not self.is_mounted:
            yield
            return
        self._make_parent(sidecar_path)
        # Truncating the lock file would cause a file system journal write on every acquisition.
        lock_fd = os.open(
            f"{sidecar_path.rpartition('/')[0]}/lock", os.O_WRONLY | os.O_CREAT, 0o666
        )
        try:
            fcntl.flock(lock_fd, fcntl.LOCK_EX)
            yield
        finally:
            os.close(lock_fd)

    def _refuse_if_taken(self, request: Write, body_path: str) -> None:
        if request.if_absent and self._is_file(body_path):
            raise ObjectExists(request.key)

    def _move_into_place(
        self, request: Write, staged_path: str, body_path: str
    ) -> None:
        self._make_parent(body_path)
        if request.if_absent and self.is_mounted:
            try:
                os.link(staged_path, body_path)
            except OSError:
                # Either a concurrent writer created the file first, or this mount doesn't support hard links.
                self._refuse_if_taken(request, body_path)
            else:
                os.unlink(staged_path)
                return
        self.filesystem.move(staged_path, body_path)

    def _publish(
        self, request: Write, staged_path: str, size: int, etag: str
    ) -> ObjectInfo:
        body_path, sidecar_path = self.paths(request.bucket, request.key)
        with self._turn(sidecar_path):
            self._refuse_if_taken(request, body_path)
            sidecar = {
                "bucket": request.bucket,
                "dest_key": request.key,
                "etag": etag,
                "written_micros": time.time_ns() // 1000,
                "metadata": dict(request.metadata),
                "sse_mode": request.sse_mode,
                "kms_key_id": request.kms_key_id,
                "writer": request.writer,
                "staged": staged_path.removeprefix(f"{self.root}/"),
                "previous": (
                    {} if request.if_absent else self._description(sidecar_path)
                ),
            }
            if not self._write_first(sidecar_path, sidecar_json := json.dumps(sidecar)):
                self._write_whole(sidecar_path, sidecar_json)
            try:
                self._move_into_place(request, staged_path, body_path)
            except Exception:
                self._forget_pending(sidecar_path)
                raise
        return ObjectInfo(etag, size, request.metadata, request.writer)

    def _forget_pending(self, sidecar_path: str) -> None:
        """Rewrite the sidecar with the committed metadata, so that it no longer depends on a staged file."""
        self._write_whole(sidecar_path, json.dumps(self._description(sidecar_path)))

    def put(self, request: Write, chunks: Iterable[bytes]) -> ObjectInfo:
        body_path, sidecar_path = self.paths(request.bucket, request.key)
        self._refuse_if_taken(request, body_path)
        staged_path, size, etag = self._stage(chunks, sidecar_path)
        try:
            return self._publish(request, staged_path, size, etag)
        except Exception:
            self.filesystem.delete_file(staged_path)
            raise

    def _upload_folder(self, upload_id: str) -> str:
        """Return the staging folder created by :meth:`begin`. The ID must be a UUID, which prevents path traversal."""
        return f"{self.root}/{_INTERNAL_DIR}/uploads/{uuid.UUID(upload_id).hex}"

    def begin(self, request: Write) -> str:
        if not self.is_mounted:
            raise ValueError("only a mounted file system takes an object in parts")
        self._refuse_if_taken(request, self.paths(request.bucket, request.key)[0])
        upload_id = uuid.uuid4().hex
        self.filesystem.create_dir(self._upload_folder(upload_id))
        self.filesystem.open_output_stream(
            f"{self._upload_folder(upload_id)}/body"
        ).close()
        return upload_id

    def stored_part(
        self, request: Write, upload_id: str, part_number: int
    ) -> str | None:
        with suppress(FileNotFoundError), open(
            f"{self._upload_folder(upload_id)}/{part_number}"
        ) as marker:
            return marker.read()
        return None

    def put_part(
        self,
        request: Write,
        upload_id: str,
        part_number: int,
        offset: int,
        chunks: Iterable[bytes],
    ) -> str:
        digest = hashlib.md5(usedforsecurity=False)
        with open(f"{self._upload_folder(upload_id)}/body", "r+b") as body:
            body.seek(offset)
            for chunk in chunks:
                body.write(chunk)
                digest.update(chunk)
        self._write_whole(
            f"{self._upload_folder(upload_id)}/{part_number}", digest.hexdigest()
        )
        return digest.hexdigest()

    def complete(
        self, request: Write, upload_id: str, part_etags: Mapping[int, str]
    ) -> ObjectInfo:
        """Publish the upload without rereading it. As on S3, the ETag is the MD5 of the part MD5s plus the part count."""
        staged_path = f"{self._upload_folder(upload_id)}/body"
        digest = hashlib.md5(
            bytes.fromhex("".join(etag for _, etag in sorted(part_etags.items()))),
            usedforsecurity=False,
        )
        return self._publish(
            request,
            staged_path,
            os.path.getsize(staged_path),
            f'"{digest.hexdigest()}-{len(part_etags)}"',
        )

    def abort(self, request: Write, upload_id: str) -> None:
        folder = self._upload_folder(upload_id)
        sidecar_path = self.paths(request.bucket, request.key)[1]
        if self._is_pending(f"{folder}/body") and self._is_file(sidecar_path):
            with self._turn(sidecar_path), suppress(json.JSONDecodeError):
                self._forget_pending(sidecar_path)
        with suppress(FileNotFoundError):
            self.filesystem.delete_dir(folder)

    def list_shard(self, shard: int) -> Iterator[str]:
        """List the sidecar paths of the objects whose key hash starts with the byte ``shard``."""
        folder = f"{self.root}/{_INTERNAL_DIR}/{shard:02x}"
        return (
            f"{folder}/{name}"
            for name in list_names(self.filesystem, folder)
            if name.endswith(".json")
        )

    def read_object(self, sidecar_path: str) -> Record | None:
        """Return an object's sidecar metadata with its size and SHA-256, or None if it is missing or uncommitted."""
        if not (sidecar := self._description(sidecar_path)):
            return None
        body_path = self.paths(sidecar["bucket"], sidecar["dest_key"])[0]
        if not self._is_file(body_path):
            return None
        size, digest = 0, hashlib.sha256()
        for chunk in read_chunks(self.filesystem, body_path, _READ_SIZE):
            digest.update(chunk)
            size += len(chunk)
        return {**sidecar, "stored_bytes": size, "sha256": digest.hexdigest()}


class FolderStore(ClientStore):
    """A destination store rooted at ``path``; see :class:`FolderClient` for the layout.

    Encryption settings are recorded with each object, but encryption itself is left to the file system.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        plain_paths: bool = True,
        inventory: DataFrame | None = None,
        throttled: bool = True,
    ):
        uri = qualify_path(spark, path)
        limits = PartLimits(most_parts=_MAX_PARTS if uri.startswith("file:") else 1)
        super().__init__(
            partial(FolderClient, uri, plain_paths), None, inventory, throttled, limits
        )
        self.spark = spark
        if not plain_paths:
            self.listed_order = (
                "sha2(concat(length(bucket), ':', bucket, dest_key), 256)"
            )

    def read_back(self) -> DataFrame:
        """Return each written object's metadata, with ``stored_bytes`` and ``sha256`` computed from its content."""
        connect = self.connect

        def list_shards(shards: Iterator[Record]) -> Iterator[Record]:
            client = connect()
            return (
                {"path": path}
                for shard in shards
                for path in client.list_shard(shard["id"])
            )

        def read_objects(files: Iterator[Record]) -> Iterator[Record]:
            client = connect()
            return filter(None, (client.read_object(file["path"]) for file in files))

        paths_df = map_records(
            self.spark.range(_NUM_SHARDS), list_shards, "path STRING"
        )
        partitioned_df = paths_df.repartition(
            get_shuffle_partitions(self.spark), "path"
        )
        objects_df = map_records(partitioned_df, read_objects, _READ_BACK_SCHEMA)
        return objects_df.selectExpr(
            "* EXCEPT (written_micros)",
            "timestamp_micros(written_micros) AS last_modified",
        )
