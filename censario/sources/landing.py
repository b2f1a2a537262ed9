"""Landing zone for delivered files, organised as ``<folder>/<layout>/<name>``."""

import posixpath
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from censario.functions.sql import literal, literals
from censario.session import clone_session_for_streaming
from censario.sources.arrivals import (
    IGNORED_FILES_PATTERN,
    LISTING_SCHEMA,
    ArrivalSource,
    write_atomically,
)
from censario.sources.folders import (
    FileSystem,
    checkpoint,
    new_scratch_path,
    task_file_system,
)

FILES_PER_BATCH = 10_000

_IS_HIDDEN = "name RLIKE '(^|/)([.]|_[^/=]*(/|$))'"
# Spark's default file open cost is several megabytes, which would create a task and an output file per few small files.
_FILE_OPEN_COST_BYTES = 16 * 1024
_BYTES_PER_TASK = 32 * 1024 * 1024
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Landing:
    """A landing folder and its delivery ``log``: ``file_path``, ``layout`` and ``delivered_at`` of each file."""

    folder: str
    log: DataFrame
    # Listed files that Spark's readers skip because a path component begins with a dot or an underscore.
    hidden: DataFrame | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Landing":
        """Create a landing zone by listing a folder that has no log, using modification times as delivery times."""
        listing_df = _list_files_recursively(spark, folder)
        hidden_df = listing_df.where(f"length > 0 AND {_IS_HIDDEN}").drop("name")
        log_df = listing_df.selectExpr(
            "file_path", "layout", "modificationTime AS delivered_at"
        )
        return cls(folder, log_df, None if hidden_df.isEmpty() else hidden_df)

    @classmethod
    def unpacked(
        cls, archive_df: DataFrame, layouts: Collection[str], folder: str | None = None
    ) -> "Landing":
        """Create a landing zone by restoring the given layouts' files from an archive table's ``file_bytes``."""
        landing = cls(
            folder or new_scratch_path(archive_df.sparkSession, "landing"), archive_df
        )
        landing.prepare(layouts)
        landing.receive(landing.delivered(layouts))
        return landing

    def delivered(self, layouts: Collection[str]) -> DataFrame:
        """Return the delivery log filtered to the given layouts."""
        return self.log.where(f"layout IN ({literals(layouts)})")

    def prepare(self, layouts: Collection[str]) -> None:
        """Create the layout folders so that they can be read before any file arrives."""
        fs = FileSystem(self.log.sparkSession, self.folder)
        for layout in layouts:
            fs.make_folder(f"{self.folder}/{layout}")

    def receive(self, archive_df: DataFrame) -> None:
        """Write archived files to the landing folder from the executors. Writes are idempotent under task retries."""
        target = FileSystem(archive_df.sparkSession, self.folder).qualified(self.folder)
        write_partition = partial(_write_files, folder=target)
        write_counts_df = archive_df.selectExpr("file_path", "file_bytes").mapInArrow(
            write_partition, "n int"
        )
        write_counts_df.write.format("noop").mode("append").save()

    def files(self, layouts: Collection[str]) -> DataFrame:
        """Return ``file_path``, ``layout``, ``path``, ``length`` and ``content`` for each non-empty file."""
        spark = self.log.sparkSession
        fs = FileSystem(spark, self.folder)
        folders = [
            folder
            for layout in layouts
            if fs.exists(folder := f"{self.folder}/{layout}")
        ]
        if not folders:
            raise FileNotFoundError(
                f"{self.folder} has no folder for any of the layouts {', '.join(layouts)}"
            )
        scan_cost_bytes = sum(
            size + count * _FILE_OPEN_COST_BYTES
            for count, size in map(fs.size_of, folders)
        )
        num_partitions = max(
            scan_cost_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        files_df = spark.read.load(
            folders, format="binaryFile", recursiveFileLookup=True
        )
        files_df = (
            _with_file_path_and_layout(files_df, self.folder)
            .selectExpr("*", "false AS hidden")
            .coalesce(num_partitions)
        )
        if self.hidden is None:
            return files_df
        hidden_df = self.hidden.where(f"layout IN ({literals(layouts)})").selectExpr(
            "*", "true AS hidden"
        )
        return files_df.unionByName(_with_content(hidden_df))

    def without_bytes(self, layouts: Collection[str]) -> DataFrame:
        """Return ``file_path`` and ``problem`` for logged files that are empty or missing, and so are never read."""
        unmatched_df = self.delivered(layouts).join(
            self.files(layouts), "file_path", "left_anti"
        )
        return unmatched_df.selectExpr(
            "file_path", "'unreadable: empty or absent' AS problem"
        )

    def arrivals(
        self,
        layouts: Collection[str],
        manifest_dir: str,
        num_partitions: int = 0,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Return a stream that lists each new file once, tracking seen files in ``manifest_dir``."""
        session = clone_session_for_streaming(self.log.sparkSession, num_partitions)
        session.dataSource.register(ArrivalSource)
        return session.readStream.load(
            format=ArrivalSource.name(),
            folder=FileSystem(session, self.folder).qualified(self.folder),
            layouts=",".join(layouts),
            manifests=FileSystem(session, manifest_dir).qualified(manifest_dir),
            filesPerBatch=files_per_batch,
        )

    def opened(self, arrivals_df: DataFrame) -> DataFrame:
        """Repartition a micro-batch of :meth:`arrivals` and load its files, returning rows like :meth:`files`."""
        listing_df = checkpoint(
            arrivals_df.repartition(
                arrivals_df.sparkSession.sparkContext.defaultParallelism, "name"
            )
        )
        return _with_content(
            _resolve_listing_paths(listing_df, self.folder).selectExpr(
                "*", f"{_IS_HIDDEN} AS hidden"
            )
        )

    def with_delivery_time(self, df: DataFrame) -> DataFrame:
        """Add ``delivered_at`` by joining to the delivery log on ``file_path``."""
        return df.join(self.log.selectExpr("file_path", "delivered_at"), "file_path")


def decode_files(
    files_df: DataFrame,
    row_decoder: Callable[[str, bytes], Iterable[dict]],
    columns: Mapping[str, pa.DataType],
    decode_errors: tuple[type[Exception], ...],
) -> DataFrame:
    """Wrap :func:`decode_batches` for a decoder that yields one row at a time."""
    schema = pa.schema({**columns, "problem": pa.string()})

    def decode_to_batches(layout: str, content: bytes) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(row_decoder(layout, content), _ROWS_PER_BATCH)
        )

    return decode_batches(files_df, decode_to_batches, columns, decode_errors)


def decode_batches(
    files_df: DataFrame,
    batch_decoder: Callable[[str, bytes], Iterable[pa.RecordBatch]],
    columns: Mapping[str, pa.DataType],
    decode_errors: tuple[type[Exception], ...],
) -> DataFrame:
    """Decode each file with ``batch_decoder(layout, content)``.

    The result has ``file_path`` and ``layout``, followed by the decoded ``columns`` and ``problem``. A file that raises
    one of ``decode_errors`` yields a single row instead, with the error message in ``problem``.
    """
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "layout": pa.string(),
            **columns,
            "problem": pa.string(),
        }
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for file in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        ):
            content = file.pop("content")
            try:
                buffer += [
                    prepend_constant_columns(batch, file)
                    for batch in batch_decoder(file["layout"], content)
                ]
            except decode_errors as error:
                buffer.append(
                    pa.RecordBatch.from_pylist(
                        [file | {"problem": f"unreadable: {error}"}], schema
                    )
                )
            if (buffered_rows := sum(map(len, buffer))) >= _ROWS_PER_BATCH:
                yield from (
                    buffer
                    if buffered_rows > 2 * _ROWS_PER_BATCH
                    else [pa.concat_batches(buffer)]
                )
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    return files_df.selectExpr("file_path", "layout", "content").mapInArrow(
        decode_partition, from_arrow_schema(schema)
    )


def prepend_constant_columns(
    batch: pa.RecordBatch, constants: Mapping[str, str]
) -> pa.RecordBatch:
    """Prepend constant string columns to a record batch."""
    arrays = [
        pa.repeat(pa.scalar(value, pa.string()), batch.num_rows)
        for value in constants.values()
    ]
    return pa.record_batch([*arrays, *batch.columns], [*constants, *batch.schema.names])


def _with_file_path_and_layout(files_df: DataFrame, folder: str) -> DataFrame:
    prefix = FileSystem(files_df.sparkSession, folder).qualified(folder) + "/"
    relative_path = f"substr(path, length({literal(prefix)}) + 1)"
    file_path = f"coalesce(try_url_decode(replace({relative_path}, '+', '%2B')), {relative_path})"
    return files_df.selectExpr(
        f"{file_path} AS file_path",
        f"substring_index({relative_path}, '/', 1) AS layout",
        "*",
    )


def _list_files_recursively(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under a folder with a distributed breadth-first traversal."""
    root = FileSystem(spark, folder).qualified(folder)
    pending_df = spark.sql("SELECT '' AS name")
    level_dfs = []
    while not pending_df.isEmpty():
        level_dfs.append(
            checkpoint(
                pending_df.mapInArrow(
                    partial(_list_folder_entries, folder=root),
                    from_arrow_schema(LISTING_SCHEMA),
                )
            )
        )
        pending_df = (
            level_dfs[-1]
            .where("length IS NULL")
            .repartition(spark.sparkContext.defaultParallelism, "name")
        )
    listing_df = reduce(DataFrame.union, level_dfs).where(
        f"length IS NOT NULL AND name NOT RLIKE {literal(IGNORED_FILES_PATTERN)}"
    )
    return _resolve_listing_paths(listing_df, folder)


def _resolve_listing_paths(listing_df: DataFrame, folder: str) -> DataFrame:
    root = FileSystem(listing_df.sparkSession, folder).qualified(folder)
    return _with_file_path_and_layout(
        listing_df.selectExpr("*", f"{literal(root + '/')} || name AS path"), folder
    )


def _list_folder_entries(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = task_file_system(folder)
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        entries = [
            {
                "name": posixpath.join(name, entry.base_name),
                "length": entry.size,
                "modificationTime": entry.mtime,
            }
            for entry in fs.get_file_info(
                pyarrow.fs.FileSelector(posixpath.join(root, name))
            )
            if entry.type in (pyarrow.fs.FileType.File, pyarrow.fs.FileType.Directory)
        ]
        yield pa.RecordBatch.from_pylist(entries, LISTING_SCHEMA)


def _with_content(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("content", arrow_udf(_contents, "binary")("path"))


def _contents(paths: pa.Array) -> pa.Array:
    contents = []
    for fs, path in map(task_file_system, paths.to_pylist()):
        with fs.open_input_file(path) as stream:
            contents.append(stream.read())
    return pa.array(contents, pa.binary())


def _encode_file_name(file_path: str) -> str:
    """Percent-encode a path, including any leading dot or underscore in each component.

    Spark skips such names, and ``..`` would allow path traversal outside the landing folder.
    """
    return re.sub(
        r"(?<![^/])[._]", lambda match: f"%{ord(match[0]):02X}", quote(file_path)
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = task_file_system(folder)
    for batch in batches:
        targets = [
            f"{root}/{_encode_file_name(path)}"
            for path in batch["file_path"].to_pylist()
        ]
        for parent in set(map(posixpath.dirname, targets)):
            fs.create_dir(parent)
        for target, content in zip(targets, batch["file_bytes"], strict=True):
            write_atomically(fs, target, content.as_buffer())
        yield pa.record_batch({"n": pa.array([batch.num_rows], pa.int32())})
