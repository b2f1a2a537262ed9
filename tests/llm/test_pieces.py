import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from censario.llm import lattice
from censario.llm.batches import decode_varints, encode_varints
from censario.llm.piece_model import PieceModel
from censario.llm.pieces import decode_pieces, encode_pieces
from censario.llm.queries import PIECE_MODEL, piece_encodings
from censario.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


def reference_encode(model, rows):
    processor = SentencePieceProcessor(model_proto=model.content)
    encoded = [
        (doc_id, text or "", processor.encode(text or "")) for doc_id, text in rows
    ]
    return [
        (doc_id, ids, len(ids), processor.decode(ids) == text)
        for doc_id, text, ids in encoded
    ]


def make_random_strings(alphabets, count):
    """Generate random (doc_id, text) rows from small alphabets so that many BPE merges overlap and tie."""
    rng = random.Random(1)
    return [
        (n, "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 70))))
        for n in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, 5_000, 0])
def test_token_ids_match_sentencepiece_for_any_broadcast_limit(
    spark, many_tasks, model, broadcast_bytes
):
    repeated_char_rows = [
        (2000 + n, "b" + char * n + "c")
        for char in " a="
        for n in (*range(70), *range(253, 259))
    ]
    rows = (
        make_edge_case_rows()
        + repeated_char_rows
        + make_random_strings(
            ["al ", "the ", "-=*/ ", "  \r;)", "ее漢😀s\n", "▁<s>"], 600
        )
    )
    assert_rows(
        encode_pieces(documents(spark, rows), model, broadcast_bytes),
        reference_encode(model, rows),
    )


def test_open_paths_stay_bounded_between_passes_for_long_words(
    spark, model, monkeypatch
):
    stored_dfs, original_stored = {}, lattice.stored

    def capture_stored(df, purpose):
        stored_dfs.setdefault(purpose, []).append(original_stored(df, purpose))
        return stored_dfs[purpose][-1]

    monkeypatch.setattr(lattice, "stored", capture_stored)
    monkeypatch.setattr(lattice, "SEGMENTS_PER_PASS", 16)
    rng = random.Random(3)
    alphabets = ["al", "aeinrst", "-=*", " ", "ab", "ое", "A"]
    rows = [
        (n, "".join(rng.choices(alphabets[n % 7], k=rng.randint(256, 3_000))))
        for n in range(42)
    ]
    assert_rows(
        encode_pieces(documents(spark, rows), model), reference_encode(model, rows)
    )
    path_lengths = [
        df.selectExpr("max(size(element_at(state.live, -1)))").first()[0]
        for df in stored_dfs["open-paths"]
    ]
    assert len(path_lengths) == 3 and max(path_lengths) < lattice.SEGMENT_CHARS


def test_sample_encodings_match_sentencepiece(spark, data_dir, model):
    assert_rows(
        piece_encodings(spark, data_dir),
        reference_encode(model, sample(data_dir, "documents", "doc_id", "text")),
    )


def test_join_reuses_exchange_for_ranked_texts(spark, many_tasks, model, capsys):
    rows = [
        (1, "one rare word"),
        (1, "one rare word"),
        (1, "another"),
        (None, "rare rare rare"),
    ]
    encoded = encode_pieces(documents(spark, rows), model, broadcast_bytes=0)
    assert_rows(encoded, reference_encode(model, rows))
    encoded.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_varints_round_trip_at_every_byte_length():
    numbers = [
        0,
        *(2**bits + offset for bits in (7, 14, 21, 28) for offset in (-1, 0)),
        2**31 - 1,
    ]
    encoded = encode_varints(np.array(numbers)).to_pylist()
    assert list(map(len, encoded)) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    decoded, counts = decode_varints(
        pa.array([b"".join(encoded[:3]), b"", b"".join(encoded[3:])])
    )
    assert (decoded.tolist(), counts.tolist()) == (numbers, [3, 0, 7])


def test_encode_decode_round_trip_preserves_text(spark, model):
    decoded = decode_pieces(
        encode_pieces(documents(spark, make_edge_case_rows()), model), model
    )
    assert_rows(
        decoded, [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 2]),
        (4, [None]),
        (5, [99_999]),
        (6, [model.byte_ids[0xFF]]),
    ]
    decoded = decode_pieces(
        with_conflicting_columns(
            make_df(spark, "doc_id bigint, token_ids array<int>", rows)
        ),
        model,
    )
    assert_rows(
        decoded, [(1, ""), (2, ""), (3, ""), (4, "⁇ "), (5, "⁇ "), (6, "\ufffd")]
    )


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    # Build a synthetic model directly in SentencePiece's protobuf format.
    rng, model_proto = random.Random(2), b""
    for piece in "<unk> ▁ a b c ▁a ab bc ca abc ▁ab cab bca aa".split():
        score = struct.pack("<f", -rng.uniform(1, 5))
        piece_type = bytes([2 if piece == "<unk>" else 1])
        entry = (
            b"\x0a"
            + bytes([len(piece.encode())])
            + piece.encode()
            + b"\x15"
            + score
            + b"\x18"
            + piece_type
        )
        model_proto += b"\x0a" + bytes([len(entry)]) + entry
    (tmp_path / "tiny.model").write_bytes(model_proto)
    model = PieceModel.load(str(tmp_path / "tiny.model"))
    rows = list(
        enumerate(
            [
                "abcab",
                "  ab   cabca ",
                "bcaabzc",
                "cabcbca abc",
                "",
                "aa b",
                "abcaabca" * 90,
            ]
        )
    )
    assert model.is_unigram and not model.keeps_text
    assert_rows(
        encode_pieces(documents(spark, rows), model), reference_encode(model, rows)
    )
