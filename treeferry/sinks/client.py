"""The calls that a task makes to an object store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol


@dataclass(frozen=True)
class Write:
    """All about an object to be written but its bytes.

    With ``if_absent`` the store itself refuses, in the same step that would publish it, to replace another
    object. ``writer`` names the copy, for stores that can remember it.
    """

    bucket: str
    key: str
    metadata: Mapping[str, str] = field(default_factory=dict)
    sse_mode: str | None = None
    kms_key_id: str | None = None
    if_absent: bool = False
    writer: str | None = None


@dataclass(frozen=True)
class ObjectInfo:
    etag: str | None
    size: int | None
    metadata: Mapping[str, str]
    writer: str | None = None


@dataclass(frozen=True)
class PartLimits:
    """What a store accepts: the least size of every part but the last, and the most parts of one object."""

    least_bytes: int = 1
    most_parts: int = 1


class ObjectExists(Exception):
    """A write ``if_absent`` found an object at its key."""


class ProbeError(Exception):
    """The store answered a probe, but not with the object or with "not found"."""

    def __init__(self, status: int, message: str):
        super().__init__(message)
        self.status = status


class ObjectClient(Protocol):
    """One thread's connection. The methods from ``begin`` on are needed only if the store's limits allow parts."""

    def head(self, bucket: str, key: str) -> ObjectInfo | None:
        """Describe an object; None means that it is absent. Any other outcome raises."""

    def find_absent(self, bucket: str, keys: Sequence[str]) -> Iterator[str]:
        """Those of the sorted, distinct ``keys`` that listings prove absent. It may leave any of them undecided."""

    def put(self, write: Write, chunks: Iterable[bytes]) -> ObjectInfo:
        """Store an object whole or not at all, and describe it as stored."""

    def begin(self, write: Write) -> str:
        """Open an upload in parts, and return the id under which any client can continue it."""

    def stored_part(self, write: Write, upload: str, number: int) -> str | None:
        """The tag of a part, counted from 1, if the upload has all of it."""

    def put_part(
        self,
        write: Write,
        upload: str,
        number: int,
        first_byte: int,
        chunks: Iterable[bytes],
    ) -> str:
        """Store a part, which readers don't see yet, and return its tag."""

    def complete(
        self, write: Write, upload: str, tags: Mapping[int, str]
    ) -> ObjectInfo:
        """Publish the parts with these tags as one object, all at once."""

    def abort(self, write: Write, upload: str) -> None:
        """Discard whatever is left of an upload, completed or not."""
