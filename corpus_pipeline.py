"""Pipeline that converts raw documents to training tokens in five sequential stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve the input columns, including extra ones, and empty
input produces empty output. Texts are never truncated, and ids may be null or duplicated.

Stages that run Python code reduce the session's Arrow batch size to bound memory usage on long-lived executors.
"""

from pyspark.sql import DataFrame, SparkSession

from censario.llm.decontamination import drop_contaminated
from censario.llm.frames import limit_arrow_batch_size, stored
from censario.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from censario.llm.piece_model import PieceModel
from censario.llm.pieces import encode_pieces
from censario.llm.quality import fit_quality_model, filter_by_quality
from censario.llm.queries import PIECE_MODEL, read_corpus
from censario.llm.secrets import redact_secrets
from censario.llm.tokenizing import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. The model is trained on the labels in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return filter_by_quality(
        docs,
        fit_quality_model(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Exact duplicate rows are reduced to one.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders and update ``n_chars`` for modified texts. No rows are dropped."""
    limit_arrow_batch_size(spark)
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with ``doc_id``, SentencePiece ``token_ids``, ``n_tokens`` and ``round_trip``."""
    limit_arrow_batch_size(spark)
    return encode_pieces(docs, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", hide_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
