"""Predefined queries over a data directory with the tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession

from censario.functions.sql import literals
from censario.llm.decontamination import find_contamination
from censario.llm.extraction import extract_articles
from censario.llm.frames import limit_arrow_batch_size
from censario.llm.importance import fit_importance, rank_by_importance
from censario.llm.licenses import scan_licenses
from censario.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from censario.llm.piece_model import PieceModel
from censario.llm.pieces import encode_pieces
from censario.llm.quality import assess_quality, fit_quality_model
from censario.llm.secrets import PATTERN_KINDS, find_secrets
from censario.llm.sharding import equal_shard_weights, write_shards
from censario.llm.spelling import count_words, group_spellings
from censario.llm.token_files import read_token_files, write_token_files
from censario.llm.tokenizing import resolve_tokenizer_path
from censario.llm.toxicity import fit_toxicity_model, score_toxicity
from censario.llm.urls import UrlRule, classify_urls
from censario.sources.folders import new_scratch_path
from censario.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Holdout split: a third of the documents, excluded from training so they can be used for evaluation.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES).selectExpr(
        *("page_id", "host", "path", "rule", "verdict"),
        "array_join(strict_terms, ',') AS strict_terms",
        "array_join(soft_terms, ',') AS soft_terms",
        "soft_weight",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive usage category."""
    return scan_licenses(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "usage",
        "array_join(sentence_ids, ',') AS sentence_ids",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    limit_arrow_batch_size(spark)
    return encode_pieces(
        read_corpus(spark, data_dir), PieceModel.load(resolve_tokenizer_path(model))
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir),
        output_path,
        resolve_tokenizer_path(tokenizer),
        END_ID,
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the heuristic rules and the trained model."""
    docs = read_corpus(spark, data_dir)
    return assess_quality(
        docs, fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def shard_placements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write all documents to shards, then read back each document's slot, shard and size in bytes."""
    output_path = output_dir or new_scratch_path(spark, "shards")
    sharded_docs = write_shards(
        read_corpus(spark, data_dir), output_path, equal_shard_weights(shards)
    )
    return sharded_docs.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    limit_arrow_batch_size(spark)
    groups = find_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(width=4, threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and the path of its container element."""
    return extract_articles(read_corpus(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path", "chosen_by"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern-matched ones."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_secrets(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN ({literals(PATTERN_KINDS)}))')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the corpus to a more common spelling at edit distance 1, if there is one."""
    return group_spellings(count_words(read_corpus(spark, data_dir)))


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank the 25% of documents that are sampled."""
    docs = read_corpus(spark, data_dir)
    model = fit_importance(docs, read_corpus(spark, data_dir, "benchmark"))
    return rank_by_importance(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout split's texts or labels."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_toxicity_model(
        docs.filter(f"NOT {HELD_OUT}"), labels.filter(f"NOT {HELD_OUT}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(toxic) AS predicted"
    )
