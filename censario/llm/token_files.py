"""Read and write token ids as compressed binary files in parallel.

A folder contains ``blocks/*.rans`` and a Parquet ``index`` with one row per block. Each file starts with the
eight-byte ``MAGIC``, followed by frames prefixed with their length and CRC-32. The first frame is the frequency table
for all tokens in the file. Each later frame is a block of whole documents: the document count, ids, id null mask and
token counts, followed by the tokens encoded with :mod:`censario.llm.rans`. All numbers are little-endian.

Each task attempt writes to unique file names, and the index, which Spark commits last, determines which files belong
to the dataset. A lost executor can leave an orphaned file, but never adds an incorrect or partial one to the dataset.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from censario.functions.sql import exprs
from censario.llm.batches import split_bytes, lengths_to_offsets, slice_batches
from censario.llm.frames import TEXT_HASH, shared, stored, select_texts
from censario.llm.rans import CorruptDataError, FrequencyTable
from censario.llm.tokenizing import TextEncoder
from censario.sources.folders import FileSystem, task_file_system

MAGIC = b"TOKRANS1"
# Each block holds the tokens of one batch slice. A task buffers all the blocks of a file in memory.
BLOCKS_PER_FILE = 16

_FRAME_HEAD = "<QI"
_INDEX = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ("offset", "n_bytes", "n_docs", "n_tokens", "first_doc_id", "last_doc_id"),
            pa.int64(),
        ),
        **dict.fromkeys(("part", "start_in_part"), pa.int64()),
    }
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Rows are not deduplicated. Null ids sort first, and ties on id are broken by text hash. A null or empty text
    produces only ``end_id``, a text is never split across blocks, and empty input produces an empty index. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    sort_keys = exprs("doc_id", TEXT_HASH)
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    fs.make_folder(f"{folder}/blocks")
    encoder = shared(spark, TextEncoder(tokenizer_path))
    write_partition = partial(
        _write_partition, folder=fs.qualified(folder), encoder=encoder, end_id=end_id
    )
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = stored(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_INDEX)),
        "token-blocks",
    )
    encoder.unpersist()
    # One row per shuffle partition.
    partitions = blocks.groupBy("part").agg(*exprs("sum(n_tokens) AS tokens"))
    partitions = partitions.selectExpr(
        "part", "sum(tokens) OVER (ORDER BY part) - tokens AS before"
    )
    index = blocks.join(broadcast(partitions), "part").selectExpr(
        "*", "before + start_in_part AS start"
    )
    index.drop("part", "before", "start_in_part").write.parquet(f"{folder}/index")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the block index: ``file``, ``offset``, ``n_bytes``, ``n_docs``, ``n_tokens``, doc id range and ``start``."""
    return spark.read.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, blocks: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. Pass a subset of
    :func:`read_token_index` as ``blocks`` to decode only those blocks. Corrupt data raises :class:`CorruptDataError`
    in the task.
    """
    blocks = (read_token_index(spark, folder) if blocks is None else blocks).select(
        "file", "offset", "start"
    )
    n_partitions = max(
        blocks.count() // BLOCKS_PER_FILE, spark.sparkContext.defaultParallelism
    )
    read_partition = partial(
        _read_blocks, folder=FileSystem(spark, folder).qualified(folder)
    )
    return (
        blocks.repartitionByRange(n_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    (fs, root), partition_id, start = (
        task_file_system(folder),
        TaskContext.get().partitionId(),
        0,
    )
    for blocks in batched(
        (
            _tokenize_batch(batch, encoder.value, end_id)
            for batch in slice_batches(batches)
        ),
        BLOCKS_PER_FILE,
    ):
        vocab_size = max(int(tokens.max()) for *_, tokens in blocks) + 1
        freq_table = FrequencyTable.from_counts(
            sum(np.bincount(tokens, minlength=vocab_size) for *_, tokens in blocks)
        )
        name = f"blocks/{partition_id:06d}-{start:012d}-{uuid.uuid4().hex}.rans"
        index_rows = []
        with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
            stream.write(MAGIC + _encode_frame(freq_table.to_bytes()))
            for doc_ids, lengths, tokens in blocks:
                frame = _encode_frame(
                    _encode_block_header(doc_ids, lengths) + freq_table.encode(tokens)
                )
                location = name, stream.tell(), len(frame)
                index_rows.append(
                    (
                        *location,
                        len(doc_ids),
                        len(tokens),
                        doc_ids[0].as_py(),
                        doc_ids[-1].as_py(),
                        partition_id,
                        start,
                    )
                )
                stream.write(frame)
                start += len(tokens)
        yield pa.record_batch(list(zip(*index_rows, strict=True)), schema=_INDEX)


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's doc ids, token counts and flattened tokens. Doc ids are copied so the texts can be freed."""
    token_ids = encoder.encode(batch["text"])
    lengths = pc.list_value_length(token_ids).to_numpy()
    tokens = np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
    return (
        pa.concat_arrays([batch["doc_id"]]),
        lengths + 1,
        tokens.astype(np.min_scalar_type(tokens.max())),
    )


def _encode_block_header(ids: pa.Array, lengths: np.ndarray) -> bytes:
    doc_ids = np.asarray(ids.fill_null(0), "<i8")
    null_mask = np.asarray(ids.is_null(), bool)
    return b"".join(
        [struct.pack("<Q", len(ids)), doc_ids, null_mask, lengths.astype("<u4")]
    )


def _encode_frame(payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEAD, len(payload), zlib.crc32(payload)) + payload


def _read_frame(stream: pa.NativeFile, offset: int, name: str) -> bytes:
    payload_offset = offset + struct.calcsize(_FRAME_HEAD)
    if payload_offset <= stream.size():
        length, checksum = struct.unpack(
            _FRAME_HEAD, stream.read_at(payload_offset - offset, offset)
        )
        if (
            0 < length <= stream.size() - payload_offset
            and zlib.crc32(payload := stream.read_at(length, payload_offset))
            == checksum
        ):
            return payload
    raise CorruptDataError(f"{name} is cut off or fails its checksum at byte {offset}")


def _read_blocks(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = task_file_system(folder)
    for name, index_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), lambda row: row["file"]
    ):
        with fs.open_input_file(f"{root}/{name}") as stream:
            if stream.read(len(MAGIC)) != MAGIC:
                raise CorruptDataError(f"{name} is not a token file")
            freq_table = FrequencyTable.from_bytes(
                _read_frame(stream, len(MAGIC), name)
            )
            for index_row in index_rows:
                yield _decode_block(
                    _read_frame(stream, index_row["offset"], name),
                    freq_table,
                    index_row["start"],
                )


def _decode_block(
    block: bytes, freq_table: FrequencyTable, start: int
) -> pa.RecordBatch:
    (n_docs,) = struct.unpack_from("<Q", block)
    doc_ids = np.frombuffer(block, "<i8", n_docs, 8)
    null_mask = np.frombuffer(block, bool, n_docs, 8 + 8 * n_docs)
    offsets = lengths_to_offsets(np.frombuffer(block, "<u4", n_docs, 8 + 9 * n_docs))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=null_mask),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": split_bytes(
                freq_table.decode(block[8 + 13 * n_docs :]), 4 * offsets
            ),
        }
    )
