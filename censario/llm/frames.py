"""Spark helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from censario.operators.joins import join_salted
from censario.sources.folders import new_scratch_path

# Maximum size of a single broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024
# Distinguishes rows with a duplicate or null doc_id.
TEXT_HASH = "xxhash64(coalesce(text, ''))"
# Size limit that limit_arrow_batch_size sets on batches sent to Python workers. Larger rows are not split.
BATCH_BYTES = 1024 * 1024

_ROW_BYTES = 48
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def ascii_lower(text: str) -> str:
    """Build a SQL expression that lowercases ASCII letters only."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    translated = f"translate({text}, '{letters.upper()}', '{letters}')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures a limit.

    Spark's default allows 10,000 documents per batch. A worker's arrays are many times larger than the input text,
    and worker memory counts towards the executor's limit in addition to the JVM heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as compressed Parquet in shared scratch storage, so the result survives executor loss.

    Upstream shuffle files are no longer needed after the write, so Spark cleans them up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def fits_broadcast(df: DataFrame, variable_bytes: str = "0") -> bool:
    """Return whether ``df`` is small enough to broadcast. ``variable_bytes`` sizes each row's strings and arrays."""
    return (
        df.selectExpr(f"coalesce(sum({_ROW_BYTES} + {variable_bytes}), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    variable_bytes: str = "0",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a much smaller ``lookup`` table.

    The lookup is broadcast if its estimated size allows. Otherwise it is replicated across several salts, and the
    ``spread_by`` expression distributes the rows of a hot key among them.
    """
    if fits_broadcast(lookup, variable_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how, spread_by)


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` that match the materialised ``doc_keys`` on ``doc_id`` and ``text_hash``."""
    return _join_on_document_keys(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that match the materialised ``doc_keys`` on ``doc_id`` and ``text_hash``."""
    return _join_on_document_keys(docs, doc_keys, "left_anti")


def _join_on_document_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = doc_keys.select("doc_id", "text_hash")
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        expr(TEXT_HASH) == keys["text_hash"]
    )
    return docs.join(
        broadcast(keys) if fits_broadcast(keys) else keys, join_condition, how
    )
