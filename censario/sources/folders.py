"""Utilities for Hadoop-compatible file systems and the cluster's shared scratch space."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers lack. It never deletes files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._spark = spark

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        ]

    def files_at(self, path: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the qualified path and size of each file at or under ``path``, including hidden files."""
        for entry in self._files.listStatus(self._path(path)):
            entry_path = entry.getPath().toString()
            yield from (
                self.files_at(entry_path)
                if entry.isDirectory()
                else [(entry_path, entry.getLen())]
            )

    def size_of(self, folder: str) -> tuple[int, int]:
        """Return the number of files under a folder and their total size in bytes."""
        summary = self._files.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def is_folder(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def changed_at(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._path(path)).toString()

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        conf = self._files.getConf()
        destination = self._path(target)
        file_util.copy(
            self._files,
            self._path(source),
            destination.getFileSystem(conf),
            destination,
            False,
            conf,
        )

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, path: str, length: int) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def task_file_system(qualified: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a :meth:`FileSystem.qualified` path to a PyArrow file system and path for use inside a task."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(qualified.replace("s3a://", "s3://", 1), safe=":/@")
    )


def distribute_file(spark: SparkSession, path: str) -> str:
    """Make a file available on every executor and return the name to pass to :func:`resolve_local_path`.

    Intended for libraries that can only open local paths. A ``file:`` path is assumed to be on a shared mount and is
    used in place. For any other store, Spark copies the file to each executor, including those that start later.
    """
    fs = FileSystem(spark, path)
    qualified = fs.qualified(path)
    name = posixpath.basename(path)
    if qualified.startswith("file:"):
        return qualified.removeprefix("file:")
    # Spark keeps the first file added under a name, so a name collision or a new version needs a uniquely named copy.
    if any(
        posixpath.basename(unquote(added_uri)) == name
        for added_uri in spark.sparkContext.listFiles
    ):
        fs.copy(qualified, copy_path := new_scratch_path(spark, "copy"))
        return distribute_file(spark, copy_path)
    spark.sparkContext.addFile(quote(qualified, safe=":/@"))
    return name


def resolve_local_path(name: str) -> Path:
    """Resolve a name returned by :func:`distribute_file` to a local path inside a task."""
    # With artifact isolation, the session's root is a direct subfolder of the application's files folder.
    root = (
        Path(SparkFiles.getRootDirectory()).absolute()
        if not posixpath.isabs(name)
        else Path("/")
    )
    return root / name if (root / name).exists() else root.parent / name


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="censario-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def rebalance_by_column(rows: DataFrame, column: str) -> DataFrame:
    """Cluster rows by ``column`` so that a partitioned write produces few files per partition.

    Rebalancing also splits skewed partitions, but requires adaptive query execution (AQE). Falls back to
    repartitioning when AQE is disabled, as it is for stateful streaming queries.
    """
    aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return rows.hint("rebalance" if aqe_enabled else "repartition", column)
