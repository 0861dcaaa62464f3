"""Folder operations and versioned publishing on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")
_COMMIT_FILE = "_commit.json"


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(self._hadoop_path(path)).toString()
        self._made_here: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.has("."):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at("."))
        )

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry."""
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(
                f"Could not rename {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def make_child(self, prefix: str, *, temporary: bool = False) -> str:
        """Create a uniquely named subfolder and return its name. If ``temporary``, delete it when Spark exits."""
        name = f"{prefix}-{uuid.uuid4().hex[:8]}"
        if self.has(name):
            return self.make_child(prefix, temporary=temporary)
        if not self._fs.mkdirs(self._at(name)):
            raise OSError(f"Could not create {self.path_of(name)}")
        self._made_here.add(name)
        if temporary:
            self._fs.deleteOnExit(self._at(name))
        return name

    def discard_child(self, name: str) -> None:
        """Delete a subfolder created by this instance. Raise ``ValueError`` for any other entry."""
        if name not in self._made_here:
            raise ValueError(f"{self.path_of(name)} was not created by this run")
        self._fs.delete(self._at(name), True)
        self._made_here.remove(name)

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))


@dataclass(frozen=True)
class Version:
    """A committed version: its data path and the metadata (``facts``) recorded by its writer."""

    path: str
    facts: dict[str, Any]


class VersionedFolder:
    """A folder whose content is replaced by writing a new version subfolder, then a commit file inside it.

    The latest subfolder with a commit file is the current version. A failed or killed write leaves no commit
    file, so readers still see the previous version. A job can also read the version it is replacing.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._published: list[str] = []

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there isn't one."""
        for name in reversed(self._names()):
            commit_file = f"{name}/{_COMMIT_FILE}"
            if self._folder.has(commit_file):
                return Version(
                    self._folder.path_of(name),
                    json.loads(self._folder.read_text(commit_file)),
                )
        return None

    def publish(
        self, write: Callable[[str], None] | None = None, **facts: Any
    ) -> Version:
        """Call ``write`` on a new, empty folder, then commit it as the current version with ``facts`` as metadata.

        Only the last two versions published by this instance are retained, so streaming jobs don't accumulate
        them. Versions from earlier runs are never deleted; see ``superseded``.
        """
        next_version = 1 + max(
            (int(_VERSION_NAME_PATTERN.fullmatch(name)[1]) for name in self._names()),
            default=0,
        )
        name = self._folder.make_child(f"v{next_version:010d}")
        try:
            if write:
                write(self._folder.path_of(name))
        except Exception:
            self._folder.discard_child(name)
            raise
        self._folder.write_text(f"{name}/{_COMMIT_FILE}", json.dumps(facts))
        self._published.append(name)
        if len(self._published) > 2:
            self._folder.discard_child(self._published.pop(0))
        return Version(self._folder.path_of(name), facts)

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one, for cleanup by a retention job."""
        current = self.current()
        paths = [self._folder.path_of(name) for name in self._names()]
        return paths[: paths.index(current.path)] if current else []

    def _names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]
