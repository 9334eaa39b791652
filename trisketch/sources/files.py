"""File and directory utilities for any file system that Spark can read."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output ``path`` exists, so a job fails before doing any work."""
    if HadoopPath(spark, path).exists():
        raise FileExistsError(path)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a path that does not exist yet, and return a DataFrame that reads it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(frames_by_path: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Run :func:`write_table` for several paths concurrently, since small writes are latency-bound."""
    if len(frames_by_path) < 2:
        return [write_table(frame, path) for path, frame in frames_by_path.items()]
    with ThreadPoolExecutor(len(frames_by_path)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(frame.sparkSession)(write_table), frame, path
            )
            for path, frame in frames_by_path.items()
        ]
        return [future.result() for future in futures]


class HadoopPath:
    """A path on a Hadoop-compatible file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def matches(self) -> list[str]:
        """Return the names matching this glob pattern, in alphabetical order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the alphabetically last name matching this glob pattern, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path)
        return statuses[-1].getPath().getName() if statuses else None

    def exists(self) -> bool:
        """Return whether this path or glob pattern matches any file or directory."""
        return bool(self._fs.globStatus(self._path))

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, text: str) -> OwnedPath:
        return self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> OwnedPath:
        """Create this file atomically, so readers never see a partial write."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._text)
        staging_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(staging_path, self._path):
            raise FileExistsError(self._text)
        return OwnedPath(self._spark, self._text)

    def new_child(self, prefix: str) -> OwnedPath:
        """Return a uniquely named path inside this directory."""
        return OwnedPath(
            self._spark, f"{self._text.rstrip('/')}/{prefix}-{uuid4().hex}"
        )


class OwnedPath(HadoopPath):
    """A file or directory created by this process. Only these paths support deletion."""

    def publish_as(self, target: OwnedPath) -> None:
        """Rename this fully written directory to ``target``, making it visible to readers."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
