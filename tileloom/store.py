"""Read and write individual files on a shared file system from any task, with access logging."""

from __future__ import annotations

import json
import posixpath
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_CHUNK_BYTES = 8 << 20
_LINES_PER_LOG_FILE = 10_000

# This process's unflushed log lines, keyed by (store root, log folder).
_log_buffers: dict[tuple[str, str], list[str]] = defaultdict(list)


@lru_cache(maxsize=64)
def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    if root.startswith("file:") or ":/" not in root:
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", root)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root))


@dataclass(frozen=True)
class Store:
    """A file store whose paths start with a slash and cannot escape its root.

    If `log_dir` is set, every call is logged there as a JSON line, partitioned by UTC date. Each task flushes its own
    log files no later than when it finishes or fails, so logging needs no shuffle and survives an aborted job.
    """

    root: str
    log_dir: str | None = None
    user: str = "unknown"

    def uri(self, path: str) -> str:
        return self.root.rstrip("/") + path

    def write(self, path: str, chunks: Iterable[bytes]) -> int:
        """Create or overwrite a file and return its size.

        Data is written to a hidden temporary file and renamed on completion, so a lost or retried task
        never leaves a partial file at the target path.
        """
        with self.logged("write", path) as entry:
            filesystem, target = self._locate(path)
            folder = posixpath.dirname(target)
            temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
            with self.logged("mkdir", posixpath.dirname(path)):
                filesystem.create_dir(folder)
            try:
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    size = sum(stream.write(chunk) for chunk in chunks)
                filesystem.move(temp_path, target)
            except Exception:
                with suppress(OSError):
                    filesystem.delete_file(temp_path)
                raise
            entry["size_bytes"] = size
        return size

    def status(self, path: str) -> fs.FileInfo | None:
        """Return a file's metadata (`size`, `mtime`), or None if there is no such file or the path is invalid."""
        try:
            with self.logged("exists", path):
                filesystem, source = self._locate(path)
                file_info = filesystem.get_file_info(source)
        except OSError:
            return None
        return file_info if file_info.is_file else None

    def children(self, path: str) -> list[fs.FileInfo]:
        """List the files and folders directly under a folder, including hidden ones."""
        with self.logged("list", path):
            filesystem, folder = self._locate(path)
            return filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )

    def file_sizes(self) -> dict[str, int]:
        """Return the size of every file in the store, keyed by path."""
        with self.logged("list", "/"):
            filesystem, folder = self._locate("/")
            listing = filesystem.get_file_info(fs.FileSelector(folder, recursive=True))
        return {
            f"/{file.path.removeprefix(folder)}": file.size
            for file in listing
            if file.is_file
        }

    def random_access(self, path: str) -> pa.NativeFile:
        with self.logged("open", path):
            filesystem, source = self._locate(path)
            return filesystem.open_input_file(source)

    def open(self, path: str, offset: int = 0) -> pa.NativeFile:
        """Open a buffered stream at `offset`. The stream is empty if the file is missing or the offset is past EOF."""
        try:
            file = self.random_access(path)
        except FileNotFoundError:
            return pa.BufferReader(b"")
        file.seek(min(offset, file.size()))
        return pa.input_stream(file, compression=None, buffer_size=_CHUNK_BYTES)

    def chunks(self, path: str) -> Iterator[bytes]:
        with self.logged("read", path) as entry:
            (filesystem, source), size = self._locate(path), 0
            with filesystem.open_input_stream(source, compression=None) as stream:
                while chunk := stream.read(_CHUNK_BYTES):
                    size += len(chunk)
                    yield chunk
            entry["size_bytes"] = size

    def read(self, path: str) -> bytes:
        return b"".join(self.chunks(path))

    def read_if_present(self, path: str) -> bytes | None:
        return self.read(path) if self.status(path) else None

    @contextmanager
    def logged(self, operation: str, path: str) -> Iterator[dict]:
        """Time and log an operation, whether it succeeds or fails. Callers may set the yielded entry's `size_bytes`."""
        now = datetime.now(timezone.utc)
        start_time = time.perf_counter()
        entry = {
            "timestamp": now.isoformat(timespec="microseconds"),
            "operation": operation,
            "path": path,
        }
        entry.update(
            size_bytes=None, duration_ms=None, success=True, error=None, user=self.user
        )
        try:
            yield entry
        except Exception as error:
            entry.update(success=False, error=describe_error(error))
            raise
        finally:
            if self.log_dir:
                entry["duration_ms"] = round(
                    1000 * (time.perf_counter() - start_time), 3
                )
                lines = _log_buffers[self.root, f"{self.log_dir}/log_date={now.date()}"]
                lines.append(json.dumps(entry) + "\n")
                if len(lines) >= _LINES_PER_LOG_FILE or TaskContext.get() is None:
                    flush_logs()

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if not path.startswith("/") or ".." in path.split("/") or "\0" in path:
            raise PermissionError(f"not a path inside the store: {path!r}")
        filesystem, base = _resolve_filesystem(self.root)
        return filesystem, base.rstrip("/") + path


def flush_logs() -> None:
    """Write this process's buffered log lines to storage."""
    while _log_buffers:
        (root, folder), lines = _log_buffers.popitem()
        Store(root).write(
            f"{folder}/{uuid.uuid4().hex}.json", ["".join(lines).encode()]
        )


def describe_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def read_uri(uri: str) -> Iterator[bytes]:
    """Read the file at a full URI in chunks."""
    folder, name = uri.rsplit("/", 1)
    return Store(folder or "/").chunks(f"/{name}")
