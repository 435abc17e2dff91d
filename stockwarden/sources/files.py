"""File utilities for any file system accessible to the Spark session."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A local, HDFS or cloud path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._name = self._path.toString()

    def __str__(self) -> str:
        return self._name

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def fingerprint(self) -> str:
        """Return the file count, size and modification time as a string for change detection."""
        summary = self._files.getContentSummary(self._path)
        mtime = self._files.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {mtime}"

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Move this file or directory with a single rename, failing if `target` exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def read_json(self) -> Any:
        """Read and parse this JSON file, which must be small enough to load into memory."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create this JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)
