"""Split-based reader for text files that Spark skips because their names begin with a dot or an underscore.

A line belongs to the split in which it starts. Each task therefore skips any partial line at the start of its split
and reads past the end of the split to complete its last line.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from censario.sources.folders import task_file_system

SPLIT_BYTES = 16 * 1024 * 1024


def read_lines_by_split(files_df: DataFrame) -> DataFrame:
    """Read the files in ``files_df`` (``path``, ``length``) like Spark's text reader, preserving line order per split.

    Each row has the file's ``uri``, the ``split_start`` offset and ``value``, the line's bytes without the trailing LF.
    A leading byte order mark is stripped. Each task holds one split in memory at a time.
    """
    split_start_expr = (
        f"explode(sequence(0L, greatest(length - 1, 0), {SPLIT_BYTES}L)) AS split_start"
    )
    splits_df = files_df.selectExpr("path", split_start_expr)
    repartitioned_df = splits_df.repartitionByRange(
        max(splits_df.count(), 1), "path", "split_start"
    )
    return repartitioned_df.mapInArrow(
        partial(_read, size=SPLIT_BYTES), "uri string, split_start bigint, value binary"
    )


def _read(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        path, start = split["path"], split["split_start"]
        if content := _read_line_aligned_range(path, start, start + size):
            lines = pa.array(content.removesuffix(b"\n").split(b"\n"), pa.binary())
            split_columns = {
                "uri": pa.repeat(quote(path), len(lines)),
                "split_start": pa.repeat(start, len(lines)),
            }
            yield pa.record_batch(split_columns | {"value": lines})


def _read_line_aligned_range(path: str, start: int, stop: int) -> bytes:
    fs, fs_path = task_file_system(path)
    with io.BufferedReader(fs.open_input_file(fs_path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        content = stream.read(stop - stream.tell())
        if content and not content.endswith(b"\n"):
            content += stream.readline()
    return content if start else content.removeprefix(BOM_UTF8)
