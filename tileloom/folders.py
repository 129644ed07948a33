"""Driver-side folder access using Spark's Hadoop file systems and credentials."""

from __future__ import annotations

import uuid
from copy import copy

from pyspark.sql import SparkSession

from tileloom.store import Store


class Folder:
    """A folder for small metadata files. Paths start with a slash. Executor tasks use `as_store` instead."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._java = spark.sparkContext._jvm
        self._path_class = self._java.org.apache.hadoop.fs.Path
        root = self._path_class(uri)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._files.makeQualified(root).toString()

    def uri(self, path: str) -> str:
        return self.root.rstrip("/") + path

    def below(self, path: str) -> Folder:
        subfolder = copy(self)
        subfolder.root = self.uri(path)
        return subfolder

    def resolved(self) -> str:
        """Return the underlying URI of this location, resolving any mount table entries."""
        return self._files.resolvePath(self._path("/")).toString()

    def as_store(self) -> Store:
        """Create the folder and return a `Store` rooted at its resolved URI."""
        self._files.mkdirs(self._path("/"))
        return Store(self.resolved())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def matches(self) -> list[str]:
        """Expand the root as a glob pattern and return the matching URIs."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path("/")) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return self._java.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.partial")
        target_path = self._path(path)
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"could not create {self.uri(path)}")

    def _path(self, path: str) -> object:
        return self._path_class(self.uri(path))


class RunFolder:
    """A uniquely named folder owned by a single run. These are the only folders the library deletes."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.folder = parent.below(f"/{self.name}")

    def remove(self) -> None:
        self.folder._files.delete(self.folder._path("/"), True)
