"""Shared streaming utilities: deduplication, idempotent writes, starting and resuming queries, and backfills."""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from censario.session import clone_session_for_streaming
from censario.sources.folders import FileSystem, escape_glob
from censario.sources.staging import StagedTable, StagingArea

# Number of appended batches between compactions, which limits how many directories a read has to open.
COMPACTION_INTERVAL = 256
BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_MAX_ROWS_PER_FILE = 5_000_000
_SOURCE_MANIFEST = "_sources.json"
# By default, the file source ignores files more than a week older than the latest one.
_UNLIMITED_FILE_AGE = "36500d"


def create_batch_writer(
    stream: DataFrame,
    staged: StagingArea,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer whose checkpoint is stored in the same staging area as its target tables."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", staged.path(f"_streams/{name}")
    )
    return writer.foreachBatch(process_batch)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first occurrence. Rows with equal keys must be identical.

    Unlike batch ``distinct``, streaming ``dropDuplicates`` does no partial aggregation before the shuffle.
    Each task therefore deduplicates locally first, so that a heavily duplicated row does not cause skew.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    # The availableNow trigger would stop a Python data source after a single batch.
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def append_once(table: StagedTable, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping the append if ``batch_id`` is already committed."""
    if table.notes().get("batch_id", -1) < batch_id:
        table.append(rows, notes={"batch_id": batch_id})
    if (batch_id + 1) % COMPACTION_INTERVAL == 0:
        table.compact()


def create_keyed_table(
    stream: DataFrame, staged: StagingArea, name: str, keys: Sequence[str]
) -> StagedTable:
    """Return a target table for ``stream``, bucketed by ``keys`` with one bucket per shuffle partition."""
    return staged.table(
        name, keys, int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def backfill(
    table: DataFrame,
    path: str,
    staged: StagingArea,
    job: Callable[[DataFrame], DataStreamWriter],
    partitions: int = 0,
) -> None:
    """Replay ``table``, stored as Parquet at ``path``, through a streaming job in several micro-batches.

    The file source reads whole files, so the job reads from an inbox directory, into which each source file is
    copied once and split to a bounded size. Rerunning a backfill in the same staging area resumes from the
    checkpoint and picks up new source files. A new job first runs on a single file to fail fast.
    """
    inbox = staged.path(f"_backfill/{posixpath.basename(path)}/inbox")
    fs = FileSystem(staged.spark, inbox)
    session = clone_session_for_streaming(staged.spark, partitions)
    is_first_run = not fs.exists(inbox)
    copied_files = _copy_new_files_to_inbox(table, path, fs, inbox)
    batch_size = min(
        ceil((len(copied_files) - 1) / (BACKFILL_BATCHES - 1)) or MAX_FILES_PER_BATCH,
        MAX_FILES_PER_BATCH,
    )
    for pattern in [min(copied_files), "*"] if is_first_run and copied_files else ["*"]:
        reader = session.readStream.schema(table.schema).options(
            maxFilesPerTrigger=batch_size, maxFileAge=_UNLIMITED_FILE_AGE
        )
        catch_up(
            job(reader.parquet(inbox, pathGlobFilter=pattern, recursiveFileLookup=True))
        )


def _copy_new_files_to_inbox(
    table: DataFrame, path: str, fs: FileSystem, inbox: str
) -> list[str]:
    """Copy new source files and return the output file names. A single rename commits the data and its manifest."""
    fs.make_folder(inbox)
    manifests = (
        json.loads(fs.read_text(f"{inbox}/{name}/{_SOURCE_MANIFEST}"))
        for name in fs.names_in(inbox)
    )
    new_files = sorted(set(table.inputFiles()).difference(*manifests))
    if not new_files:
        return []
    base_path = (
        path
        if FileSystem(table.sparkSession, path).is_folder(path)
        else posixpath.dirname(path)
    )
    reader = table.sparkSession.read.schema(table.schema).option("basePath", base_path)
    rows = reader.parquet(*(escape_glob(unquote(uri)) for uri in new_files))
    delivery_id = uuid.uuid4().hex
    temp_dir = f"{posixpath.dirname(inbox)}/{delivery_id}"
    rows_per_file = min(max(rows.count() // BACKFILL_BATCHES, 1), _MAX_ROWS_PER_FILE)
    rows.select(table.columns).write.option("maxRecordsPerFile", rows_per_file).parquet(
        temp_dir
    )
    copied_files = [name for name in fs.names_in(temp_dir) if name.startswith("part-")]
    fs.publish_text(f"{temp_dir}/{_SOURCE_MANIFEST}", json.dumps(new_files))
    fs.rename(temp_dir, f"{inbox}/{delivery_id}")
    return copied_files
