"""Folder-level operations on any file system accessible to the session."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A fully qualified path, resolved with the session's Hadoop configuration and credentials.

    Each method makes one or a few metadata calls from the driver, so use this only for folders
    and small control files. Data files should be processed on executors.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not path or not str(path).strip():
            raise ValueError("a path is required")
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: object) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or mounted disk, as opposed to HDFS or an object store."""
        return self.uri.startswith("file:")

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one is nested inside the other."""
        prefix = self.uri.rstrip("/") + "/"
        other_prefix = other.uri.rstrip("/") + "/"
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children; empty if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_bytes(self) -> bytes:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Create this file and its parent folders; fails if the file exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)


class TempFolder(Location):
    """A uniquely named temporary folder in ``parent``; the only kind of location ever deleted.

    It is created on first write. When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def rename(self, target: Location) -> None:
        """Move to ``target``, which must not exist, and track the new path for cleanup."""
        self.move_to(target)
        self._path, self.uri = target._path, target.uri

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only ``subfolder`` if given."""
        self._system.delete((self / subfolder)._path, True)
