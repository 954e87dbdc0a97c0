"""Folder utilities for any file system Spark can access, including the shared folder for intermediate results."""

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to the folder.

    An instance can only delete paths it created, which are tracked in `created`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.created: set[str] = set()
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop.Path(self / name)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths matching a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def size(self, name: str) -> int:
        """Return the size of a file or folder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def holds(self, full_path: str) -> bool:
        """Return whether a fully qualified path is inside this folder."""
        return full_path.startswith(
            self._files.makeQualified(self._hadoop.Path(self.path)).toString() + "/"
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._child(name)) or not self._files.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(self / name)
        self.created.add(name)

    def touch(self, name: str) -> None:
        """Create an empty file. An existing file is never overwritten."""
        self._files.create(self._child(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    def copy(self, name: str, new_name: str) -> None:
        """Copy a small file or folder. The data passes through the driver."""
        fs = self._files
        self._hadoop.FileUtil.copy(
            fs, self._child(name), fs, self._child(new_name), False, fs.getConf()
        )

    def new_name(self, prefix: str, suffix: str = "") -> str:
        """Generate a unique name for a new output folder and track it in `created`."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}{suffix}"
        self.created.add(name)
        return name

    def new_scratch(self, prefix: str) -> str:
        """Create a scratch folder that is deleted on application exit, and return its path."""
        name = self.new_name(prefix)
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return self / name

    def remove_created(self, except_for: set[str]) -> None:
        for name in self.created - except_for:
            self._files.delete(self._child(name), True)
            self._files.cancelDeleteOnExit(self._child(name))
            self.created.remove(name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by `spark.checkpoint.dir`, setting it up for checkpointing if needed.

    If it is not set, a local session uses a temporary folder that is deleted on application exit. On a cluster,
    it must point to a folder that all nodes can access.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir and Folder(spark, configured_dir).holds(current_dir)):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            Folder(spark, Path(tempfile.gettempdir()).as_uri()).new_scratch("platewise")
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder and return its path. It is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).new_scratch(prefix)
