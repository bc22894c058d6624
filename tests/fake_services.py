"""In-process stand-ins for the Drive and S3 SDKs, made up for the tests. Tasks share them through files."""

from __future__ import annotations

import hashlib
import json
import re
import sys
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ServiceError(Exception):
    def __init__(self, status: int):
        super().__init__(f"HTTP {status}")
        self.status_code = status
        self.response = {"ResponseMetadata": {"HTTPStatusCode": status}}


class FakeRequest:
    def __init__(self, answer: Callable[[dict], object], **arguments):
        self.answer = answer
        self.arguments = arguments
        self.headers = {}

    def execute(self, num_retries: int = 0):
        return self.answer(self.headers)


class FakeDrive:
    """``items`` are Drive's item members plus ``parents`` and, where there is one, ``content``."""

    def __init__(self, items: list[dict], forbidden_folders: tuple[str, ...] = ()):
        self.items = {item["id"]: item for item in items}
        self.forbidden_folders = forbidden_folders

    def _members(self, item: dict) -> dict:
        return {
            name: value
            for name, value in item.items()
            if name not in ("content", "parents")
        }

    def files(self) -> FakeDrive:
        return self

    def list(
        self, q: str, pageSize: int, pageToken: str | None = None, **arguments
    ) -> FakeRequest:
        assert (
            arguments["supportsAllDrives"]
            and arguments["includeItemsFromAllDrives"]
            and "trashed = false" in q
        )
        folder_id = re.sub(
            r"\\(.)", r"\1", re.search(r"'((?:[^'\\]|\\.)*)' in parents", q).group(1)
        )

        def answer(_: dict) -> dict:
            if folder_id in self.forbidden_folders:
                raise ServiceError(403)
            if pageToken is None:
                return {"nextPageToken": "0"}
            children = [
                self._members(item)
                for item in self.items.values()
                if folder_id in item["parents"]
            ]
            start = int(pageToken)
            end = int(pageToken) + pageSize
            return {
                "files": children[start:end],
                "nextPageToken": str(end) if end < len(children) else "",
            }

        return FakeRequest(answer, q=q, pageSize=pageSize, **arguments)

    def list_next(self, request: FakeRequest, answer: dict) -> FakeRequest | None:
        return (
            self.list(**request.arguments, pageToken=answer["nextPageToken"])
            if answer["nextPageToken"]
            else None
        )

    def get(self, fileId: str, **arguments) -> FakeRequest:
        def answer(_: dict) -> dict:
            if fileId not in self.items:
                raise ServiceError(404)
            return self._members(self.items[fileId])

        return FakeRequest(answer)

    def get_media(self, fileId: str, **arguments) -> FakeRequest:
        def answer(headers: dict) -> bytes:
            content = self.items[fileId].get("content")
            if content is None:
                raise ServiceError(403)
            first, last = map(int, re.findall(r"\d+", headers["range"]))
            if first >= len(content):
                raise ServiceError(416)
            return content[first : last + 1]

        return FakeRequest(answer)


class FakeS3:
    """Keys that contain ``secret`` can't be probed. The first upload of ``crash_key`` ends its task."""

    def __init__(
        self, folder: str, crash_key: str | None = None, page_size: int = 1000
    ):
        self.folder = Path(folder)
        self.crash_key = crash_key
        self.page_size = page_size

    def _path(self, bucket: str, key: str) -> Path:
        return (
            self.folder
            / f"{hashlib.sha256(f'{bucket}/{key}'.encode()).hexdigest()}.json"
        )

    def probed_keys(self) -> list[str]:
        """The key of every ``head_object`` call so far."""
        return sorted((self.folder / "heads").read_text().splitlines())

    def head_object(self, Bucket: str, Key: str) -> dict:
        with (self.folder / "heads").open("a") as log:
            log.write(f"{Key}\n")
        if "secret" in Key:
            raise ServiceError(403)
        if not self._path(Bucket, Key).exists():
            raise ServiceError(404)
        stored = json.loads(self._path(Bucket, Key).read_text())
        return {
            "ETag": stored["etag"],
            "ContentLength": len(stored["hex"]) // 2,
            "Metadata": stored.get("Metadata"),
        }

    def list_objects_v2(self, Bucket: str, Prefix: str, StartAfter: str) -> dict:
        keys = sorted(
            key for key in self.objects() if key.startswith(Prefix) and key > StartAfter
        )
        return {
            "Contents": [{"Key": key} for key in keys[: self.page_size]],
            "IsTruncated": len(keys) > self.page_size,
        }

    def put_object(
        self,
        Bucket: str,
        Key: str,
        Body: bytes,
        IfNoneMatch: str | None = None,
        **settings,
    ) -> None:
        crashed = self.folder / "crashed"
        if Key == self.crash_key and not crashed.exists():
            crashed.touch()
            raise SystemExit(1)
        path = self._path(Bucket, Key)
        if IfNoneMatch == "*" and path.exists():
            raise ServiceError(412)
        uploads = 1 + (json.loads(path.read_text())["uploads"] if path.exists() else 0)
        stored = {
            "key": Key,
            "hex": Body.hex(),
            "etag": f'"tag-{len(Body)}"',
            "uploads": uploads,
            **settings,
        }
        path.with_suffix(".part").write_text(json.dumps(stored))
        path.with_suffix(".part").replace(path)

    def create_multipart_upload(self, Bucket: str, Key: str, **settings) -> dict:
        upload = f"upload-{uuid.uuid4().hex}"
        (self.folder / f"{upload}.0").write_text(json.dumps(settings))
        return {"UploadId": upload}

    def _parts(self, upload: str) -> dict[int, Path]:
        if not (self.folder / f"{upload}.0").exists():
            raise ServiceError(404)
        return {int(path.suffix[1:]): path for path in self.folder.glob(f"{upload}.*")}

    def upload_part(self, UploadId: str, PartNumber: int, Body: bytes, **place) -> dict:
        (self.folder / f"{UploadId}.{PartNumber}").write_bytes(Body)
        return {"ETag": f"part-{PartNumber}"}

    def list_parts(
        self, UploadId: str, PartNumberMarker: int, MaxParts: int, **place
    ) -> dict:
        numbers = sorted(
            number for number in self._parts(UploadId) if number > PartNumberMarker
        )
        return {
            "Parts": [
                {"PartNumber": number, "ETag": f"part-{number}"}
                for number in numbers[:MaxParts]
            ]
        }

    def complete_multipart_upload(
        self, UploadId: str, MultipartUpload: dict, **arguments
    ) -> None:
        parts = self._parts(UploadId)
        named = MultipartUpload["Parts"]
        assert all(part["ETag"] == f"part-{part['PartNumber']}" for part in named)
        body = b"".join(parts[part["PartNumber"]].read_bytes() for part in named)
        self.put_object(Body=body, **arguments, **json.loads(parts[0].read_text()))
        self.abort_multipart_upload(UploadId)

    def abort_multipart_upload(self, UploadId: str, **place) -> None:
        for path in self._parts(UploadId).values():
            path.unlink()

    def objects(self) -> dict[str, dict]:
        found = (json.loads(path.read_text()) for path in self.folder.glob("*.json"))
        return {stored["key"]: stored for stored in found}
