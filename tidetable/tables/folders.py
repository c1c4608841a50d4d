"""Folder operations and a versioned commit log for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

COMMITS_DIR = "_commits"
DATA_DIR = "data"
MAX_RETAINED_COMMITS = 10


class ConcurrentWriteError(RuntimeError):
    """Raised when an operation conflicts with another writer's changes."""


class Folder:
    """File system operations that the DataFrame API lacks. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    @property
    def is_local(self) -> bool:
        """Whether the folder is on a locally mounted file system."""
        return self.path.startswith("file:")

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is an existing file."""
        return self._files.isFile(self._resolve(name))

    def entries(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(name))
        ]
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def make(self, name: str = ".") -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(name))

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary path to its final name, which must not already exist."""
        target = self._resolve(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(temp_name), target
        ):
            raise ConcurrentWriteError(f"{self.child(name)} already exists")

    def _resolve(self, name: str) -> Any:
        return self._hadoop_path(self.child(name))


class CommitFolder(Folder):
    """A folder whose latest commit, a small JSON file, lists the active data folders.

    Data is always written to a new subfolder and becomes visible only on commit, so an interrupted
    write leaves the previous contents intact. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._own_data: set[str] = set()
        self._own_commits: list[str] = []
        self._latest_name = self._latest_content = None

    def latest(self) -> tuple[int, Any]:
        """Return the version and contents of the latest commit, or ``(0, None)`` if there is none."""
        sorted_commits = self._files.globStatus(self._resolve(f"{COMMITS_DIR}/*.json"))
        if not sorted_commits:
            return 0, None
        name = sorted_commits[-1].getPath().getName()
        if name != self._latest_name:
            self._latest_name, self._latest_content = name, self.read_json(
                f"{COMMITS_DIR}/{name}"
            )
        return int(name.removesuffix(".json")), self._latest_content

    def commit(self, version: int, content: Any) -> None:
        """Publish a commit, failing if the version already exists."""
        name = f"{COMMITS_DIR}/{version:012d}.json"
        self.create_json(name, content)
        self._own_commits.append(name)
        if len(self._own_commits) > MAX_RETAINED_COMMITS:
            self._files.delete(self._resolve(self._own_commits.pop(0)), False)

    def new_data_folder(self) -> str:
        """Allocate a unique name for a new data folder."""
        name = f"{DATA_DIR}/{uuid.uuid4().hex}"
        self._own_data.add(name)
        return name

    def discard(self, names: Iterable[str]) -> list[str]:
        """Delete the given data folders, partitions or files if this instance created them.

        Returns the names that were skipped because another run wrote them.
        """
        skipped = []
        for name in names:
            if "/".join(name.split("/")[:2]) in self._own_data:
                self._files.delete(self._resolve(name), True)
                self._own_data.discard(name)
            else:
                skipped.append(name)
        return skipped
