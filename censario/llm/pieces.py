"""SentencePiece encoding and decoding of a corpus, segmenting each distinct word only once.

Words are counted across all documents and segmented by :mod:`censario.llm.lattice`. The most frequent words, up to a
size limit, are broadcast with their token ids, and each text is dictionary-encoded as their frequency ranks, which is
far more compact. The remaining words are rare, so they can be joined to their token ids without hot keys. The results
are joined back to each document to assemble its token sequence.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from censario.functions.sql import exprs
from censario.llm.batches import (
    WordLookup,
    decode_varints,
    concat_lists,
    concat_ranges,
    slice_batches,
    encode_varints,
    hash_words,
)
from censario.llm.frames import BROADCAST_BYTES, shared, stored, select_texts
from censario.llm.lattice import CHARS_PER_TASK, segment_words
from censario.llm.piece_model import PieceModel

# _RARE is a placeholder rank for a text's next rare word. Frequent word ranks start at _FREQUENT.
_RARE, _FREQUENT = range(2)
# Rows with the same join key have the same text and share one list of rare words.
_JOIN_KEYS = ["id_hash", "text_hash"]
_RANKED_SCHEMA = (
    "doc_id bigint, digest bigint, size int, ranks binary, rare array<string>"
)
_ENCODED_SCHEMA = (
    "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
)


def encode_pieces(
    docs: DataFrame, model: PieceModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    Token ids match the SentencePiece library's, without BOS or EOS tokens. As in the library, the space marker U+2581
    in a text decodes to a space, and tied merges are resolved leftmost first. User-defined symbols get no priority,
    and a model without byte fallback emits one unknown id per unknown character. ``round_trip`` indicates whether the
    decoded text equals the original, compared by 64-bit hash.

    The output has one row per input row, regardless of id, and is empty for empty input. Null and empty texts have no
    tokens. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    broadcast_model = shared(spark, model)
    lexicon = stored(
        segment_words(_build_vocabulary(texts, broadcast_model), model), "lexicon"
    )
    min_frequency = _find_min_broadcast_frequency(lexicon, broadcast_bytes)
    broadcast_lookup = shared(
        spark, _collect_word_lookup(lexicon.filter(f"uses >= {min_frequency}"))
    )
    # Both consumers read all columns, so Spark reuses the shuffle and texts are split and ranked only once.
    ranked = (
        texts.mapInArrow(
            partial(_rank_words, model=broadcast_model, frequent=broadcast_lookup),
            _RANKED_SCHEMA,
        )
        .selectExpr(
            "*", "xxhash64(doc_id) AS id_hash", "coalesce(digest, 0) AS text_hash"
        )
        .repartition(*_JOIN_KEYS)
    )
    rare_ids = (
        ranked.mapInArrow(
            _explode_rare_words, "id_hash bigint, text_hash bigint, at int, word string"
        )
        .join(lexicon.filter(f"uses < {min_frequency}").hint("merge"), "word")
        # A document's rare words are spread across tasks, so map-side aggregation would only increase shuffle size.
        .repartition(*_JOIN_KEYS)
        .groupBy(*_JOIN_KEYS)
        .agg(*exprs("sort_array(collect_set(struct(at, ids))).ids AS rare_ids"))
    )
    assemble = partial(
        _assemble_token_ids, model=broadcast_model, frequent=broadcast_lookup
    )
    return ranked.join(rare_ids, _JOIN_KEYS, "left").mapInArrow(
        assemble, _ENCODED_SCHEMA
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` of any length, returning ``doc_id`` and ``text``. Other columns are ignored.

    Null or empty arrays decode to an empty string. Control ids are skipped, and null or out-of-range ids decode as the
    unknown piece. The output has one row per input row, regardless of id or duplicates, and is empty for empty input.
    """
    broadcast_model = shared(encoded.sparkSession, model)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "size"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": broadcast_model.value.decode(batch["ids"]),
                }
            )

    sanitize_id_expr = (
        f"id -> if(id >= 0 AND id < {len(model.spellings)}, id, {model.unknown_id})"
    )
    return (
        encoded.selectExpr(
            "bigint(doc_id) AS doc_id",
            f"transform(coalesce(token_ids, array()), {sanitize_id_expr}) AS ids",
        )
        .selectExpr("*", "4 * size(ids) AS size")
        .mapInArrow(decode_batches, "doc_id bigint, text string")
    )


def _build_vocabulary(texts: DataFrame, model: Broadcast) -> DataFrame:
    """Return each distinct ``word`` and its corpus frequency (``uses``), partitioned for lattice segmentation."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, model=model), "word string, uses bigint"
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(*exprs("sum(uses) AS uses")), "words"
    )
    total_chars = word_counts.selectExpr("coalesce(sum(length(word)), 0)").first()[0]
    n_partitions = max(
        total_chars // CHARS_PER_TASK,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return word_counts.repartition(n_partitions, "word").sortWithinPartitions("word")


def _find_min_broadcast_frequency(lexicon: DataFrame, broadcast_bytes: int) -> int:
    """Return the smallest power of two such that all words with at least that frequency fit in ``broadcast_bytes``."""
    size_histogram = lexicon.groupBy(*exprs("length(bin(uses))")).agg(
        *exprs("sum(20 + octet_length(word) + 4 * size(ids))")
    )
    for bit_length, size_bytes in sorted(size_histogram.collect(), reverse=True):
        broadcast_bytes -= size_bytes
        if broadcast_bytes < 0:
            return 1 << bit_length
    return 1


def _collect_word_lookup(lexicon: DataFrame) -> WordLookup:
    """Collect words into a lookup by descending frequency, so the most common get the shortest varint ranks."""
    table = lexicon.toArrow().sort_by([("uses", "descending")])
    lookup = WordLookup()
    lookup.add(table["word"].combine_chunks(), table["ids"].combine_chunks())
    return lookup


def _count_words(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = model.value.words(batch["text"].to_pylist())
        yield pa.record_batch(
            {"word": words.vocabulary, "uses": np.bincount(words.codes)}
        )


def _rank_words(
    batches: Iterable[pa.RecordBatch], model: Broadcast, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each text as word ``ranks``. Words missing from the lookup are listed, in order, in ``rare``."""
    for batch in slice_batches(batches):
        words = model.value.words(batch["text"].to_pylist())
        indices = frequent.value.places(words.vocabulary)
        ranks = np.where(indices >= 0, indices + _FREQUENT, _RARE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": hash_words(batch["text"].cast(pa.string())).view(np.int64),
                "size": pc.binary_length(batch["text"]).cast(pa.int32()),
                "ranks": words.written(encode_varints(ranks)),
                "rare": words.occurrences(
                    ranks == _RARE, words.vocabulary.filter(ranks == _RARE)
                ),
            }
        )


def _explode_rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pc.list_value_length(batch["rare"]).to_numpy()
        keys = batch.select(_JOIN_KEYS).take(
            np.repeat(np.arange(batch.num_rows), counts)
        )
        positions = pa.array(concat_ranges(np.zeros_like(counts), counts), pa.int32())
        yield keys.append_column("at", positions).append_column(
            "word", batch["rare"].flatten()
        )


def _assemble_token_ids(
    batches: Iterable[pa.RecordBatch], model: Broadcast, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "size"):
        ranks, counts = decode_varints(batch["ranks"])
        indices = ranks - _FREQUENT
        frequent_ids = frequent.value.ids
        rare_positions = np.flatnonzero(ranks == _RARE)
        rare_ids = batch["rare_ids"].flatten().cast(frequent_ids.type)
        if len(rare_positions) != len(rare_ids):
            raise RuntimeError(
                "the documents changed between two passes; encode a stored table"
            )
        indices[rare_positions] = len(frequent_ids) + np.arange(len(rare_ids))
        token_ids = concat_lists(
            pa.concat_arrays([frequent_ids, rare_ids]).take(indices), counts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": token_ids,
                "n_tokens": pc.list_value_length(token_ids).cast(pa.int64()),
                "round_trip": hash_words(model.value.decode(token_ids)).view(np.int64)
                == batch["digest"].to_numpy(),
            }
        )
