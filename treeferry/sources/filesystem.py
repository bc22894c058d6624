"""File access from inside a task, for local mounts and for the file systems that Arrow supports."""

from __future__ import annotations

import os
import re
import stat
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

from pyarrow import fs

_MIN_READ_BYTES = 4096


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI written as Hadoop would, with ``s3a`` for S3."""
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return filesystem, path.rstrip("/")


def list_directory(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """A directory's entries, hidden ones included; a local directory is streamed.

    A symbolic link to a folder, or a name that isn't UTF-8, is listed as of unknown type. It then
    fails by itself instead of ending the listing or leading it in a circle.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(path))
        return
    with os.scandir(path) as entries:
        for entry in entries:
            spelled = os.fsencode(entry.path).decode("utf-8", "backslashreplace")
            if spelled != entry.path or (entry.is_symlink() and entry.is_dir()):
                yield fs.FileInfo(spelled, fs.FileType.Unknown)
            else:
                yield filesystem.get_file_info(entry.path)


def list_names(filesystem: fs.FileSystem, path: str) -> Iterator[str]:
    """Only the names in a directory, which needs no look at each entry. There are none if there is no directory."""
    with suppress(FileNotFoundError, NotADirectoryError):
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(path) as entries:
                yield from (entry.name for entry in entries)
        else:
            yield from (entry.base_name for entry in list_directory(filesystem, path))


def get_file_size(filesystem: fs.FileSystem, path: str) -> int | None:
    """A regular file's length, or None if there is no such file."""
    if isinstance(filesystem, fs.LocalFileSystem):
        try:
            found = os.stat(path)
        except (FileNotFoundError, NotADirectoryError):
            return None
        except (OSError, ValueError):
            # Arrow decides which of the rarer errors mean that there is no file.
            pass
        else:
            return found.st_size if stat.S_ISREG(found.st_mode) else None
    info = filesystem.get_file_info(path)
    return info.size if info.is_file else None


def write_chunks(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes], append: bool = False
) -> None:
    """Write or extend a file, and close it. A local one needs no stream, which costs more than a small write."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        open_stream = (
            filesystem.open_append_stream if append else filesystem.open_output_stream
        )
        with open_stream(path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return
    descriptor = os.open(
        path, os.O_WRONLY | os.O_CREAT | (os.O_APPEND if append else os.O_TRUNC), 0o666
    )
    try:
        for chunk in chunks:
            written = 0
            while written < len(chunk):
                written += os.write(descriptor, memoryview(chunk)[written:])
    finally:
        os.close(descriptor)


def read_range(
    filesystem: fs.FileSystem, path: str, start: int, stop: int, chunk_size: int
) -> Iterator[bytes]:
    """A file's bytes from ``start`` up to ``stop``, or up to its end if that comes first."""
    with filesystem.open_input_file(path) as file:
        for first_byte in range(start, min(stop, file.size()), chunk_size):
            yield file.read_at(min(chunk_size, stop - first_byte), first_byte)


def read_chunks(
    filesystem: fs.FileSystem, path: str, chunk_size: int
) -> Iterator[bytes]:
    """A file's bytes as stored, whatever its extension."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        with filesystem.open_input_stream(path, compression=None) as stream:
            yield from iter(partial(stream.read, chunk_size), b"")
        return
    descriptor = os.open(path, os.O_RDONLY)
    try:
        # A read allocates all that it asks for, however little the file holds.
        wanted = min(chunk_size, max(os.fstat(descriptor).st_size, _MIN_READ_BYTES))
        yield from iter(partial(os.read, descriptor, wanted), b"")
    finally:
        os.close(descriptor)
