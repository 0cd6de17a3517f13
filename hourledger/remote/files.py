"""File system access to Hadoop-style paths from Python code running in a Spark task."""

from __future__ import annotations

import os
import re
from urllib.parse import quote

from pyarrow import fs

_HADOOP_PATH = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):(?=/))?(?://([^/]*))?(.*)", re.DOTALL
)
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_PADDING_BYTES = b" " * (1 << 16)


def to_arrow_uri(location: str) -> str:
    """Convert an unescaped Hadoop path to the percent-encoded URI that Arrow expects."""
    scheme, authority, path = _HADOOP_PATH.fullmatch(location).groups("")
    if scheme in ("", "file"):
        return f"file://{quote(os.path.abspath(path))}"
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(to_arrow_uri(location))


class TaskFolder:
    """A shared directory of small files used to coordinate tasks.

    Writers poll these directories before every request, so mounted ones are queried directly
    through ``os`` to avoid Arrow's per-file stat call.
    """

    def __init__(self, location: str):
        self._system, self._path = resolve_filesystem(location)
        self._system.create_dir(self._path)
        self.is_mounted = isinstance(self._system, fs.LocalFileSystem)

    def names(self) -> list[str]:
        if self.is_mounted:
            return os.listdir(self._path)
        return [
            info.base_name
            for info in self._system.get_file_info(fs.FileSelector(self._path))
        ]

    def holds(self, name: str) -> bool:
        path = f"{self._path}/{name}"
        return (
            os.path.isfile(path)
            if self.is_mounted
            else self._system.get_file_info(path).is_file
        )

    def read(self, name: str) -> bytes | None:
        try:
            with self._system.open_input_stream(f"{self._path}/{name}") as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, content: bytes = b"") -> None:
        """Write the content durably: remote stores persist it on close, disks on fsync."""
        path = f"{self._path}/{name}"
        with self._system.open_output_stream(path) as stream:
            stream.write(content)
        if content and self.is_mounted:
            with open(path, "rb") as file:
                os.fsync(file)

    def start_log(self, name: str) -> DurableLineLog:
        """Create a log that other tasks can read while it grows. Requires a mounted directory."""
        return DurableLineLog(f"{self._path}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        self._system.move(f"{self._path}/{name}", f"{self._path}/{new_name}")

    def remove(self, name: str) -> None:
        self._system.delete_file(f"{self._path}/{name}")


class DurableLineLog:
    """A new log file on a mounted disk. Each line is synced to disk before ``add`` returns.

    Growing a file also requires syncing its new size, which adds disk latency, so lines overwrite
    preallocated whitespace instead. A killed writer leaves this padding at the end of the file.
    """

    def __init__(self, path: str):
        self._file = open(path, "xb")
        self._room = 0

    def add(self, line: bytes) -> None:
        self._room -= self._file.write(line + b"\n")
        if self._room < 0:
            self._room = self._file.write(_PADDING_BYTES)
            self._file.seek(-self._room, os.SEEK_CUR)
        self._file.flush()
        getattr(os, "fdatasync", os.fsync)(self._file)

    def close(self) -> None:
        with self._file:
            self._file.truncate()
