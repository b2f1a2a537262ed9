import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from censario.llm import batches, token_files, tokenizing
from censario.llm.queries import WORD_TOKENIZER, token_file_contents
from censario.llm.rans import TOKENS_PER_CHECKPOINT, CorruptDataError, FrequencyTable
from censario.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from censario.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, prose, sample
from tests.support import assert_rows


def pack_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@pytest.mark.parametrize("size", [1, 2, 511, 1025, 2 * TOKENS_PER_CHECKPOINT + 7])
@pytest.mark.parametrize("symbols", [1, 3, 200_000])
def test_blocks_round_trip_and_compress_near_entropy_bound(size, symbols):
    tokens = np.random.default_rng(size).zipf(1.3, size) % symbols
    counts = np.bincount(tokens)
    table = FrequencyTable.from_bytes(FrequencyTable.from_counts(counts).to_bytes())
    block = table.encode(tokens)
    assert np.array_equal(table.decode(block), tokens)
    assert (
        len(block) <= -np.log2(counts[tokens] / size).sum() / 8 * 1.02 + size / 32 + 64
    )


def test_decode_rejects_corrupt_block():
    tokens = np.random.default_rng(0).integers(0, 50, 5_000)
    table = FrequencyTable.from_counts(np.bincount(tokens))
    block = bytearray(table.encode(tokens))
    block[1_000] ^= 1  # Flip one bit to simulate corruption.
    with pytest.raises(CorruptDataError):
        table.decode(bytes(block))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_round_trip_all_rows_in_order(
    spark, many_tasks, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 2)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2_000)
    rows = (
        make_edge_case_rows()
        + [(300 - n, prose(n, n)) for n in range(150)]
        + [(1, "a<|endoftext|>b # ## e\u0301 \u0301")]
    )
    write_token_files(
        documents(spark, rows), str(tmp_path), resolve_tokenizer_path(name), end_id=2
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = list(
        zip(
            [row[0] for row in rows],
            pack_token_ids(name, [text or "" for _, text in rows]),
            strict=True,
        )
    )
    assert_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    last_block_df = (
        read_token_index(spark, str(tmp_path))
        .orderBy("start", ascending=False)
        .limit(1)
    )
    assert (
        read_token_files(spark, str(tmp_path), last_block_df).collect()
        == actual[-last_block_df.first().n_docs :]
    )


def test_ignores_orphan_files_and_rejects_overwrites_and_truncated_files(
    spark, tmp_path
):
    write_token_files(
        documents(spark, [(1, prose(1, 99))]),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    (block_file,) = Path(tmp_path, "blocks").iterdir()
    # Simulate a partial file left behind by a failed task.
    block_file.with_name("stray.rans").write_bytes(block_file.read_bytes()[:40])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(WORD_TOKENIZER),
            end_id=2,
        )
    block_file.write_bytes(block_file.read_bytes()[:-3])
    with pytest.raises(Exception, match="cut off or fails its checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_checksums_match_tokenizer_output(spark, data_dir):
    doc_ids, texts = zip(
        *sorted(sample(data_dir, "documents", "doc_id", "text")), strict=True
    )
    packed = pack_token_ids(WORD_TOKENIZER, list(texts))
    token_counts = [len(token_bytes) // 4 for token_bytes in packed]
    expected = zip(
        doc_ids,
        [0, *accumulate(token_counts)],
        token_counts,
        map(zlib.crc32, packed),
        strict=False,
    )
    assert_rows(token_file_contents(spark, data_dir), list(expected))
