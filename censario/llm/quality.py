"""Document quality filtering using two heuristic rules and boosted trees trained on text statistics."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, xxhash64

from censario.functions.sql import exprs, listed
from censario.llm.batches import columns_except, slice_batches
from censario.llm.frames import select_texts
from censario.llm.statistics import (
    COUNT_NAMES,
    FEATURES,
    build_feature_matrix,
    compute_text_counts,
)
from censario.llm.trees import BoostingConfig, Forest, fit_forest

MAX_TRAINING_ROWS = 20_000

_log = logging.getLogger(__name__)
_COUNTS_SCHEMA = listed(f"{name} bigint" for name in COUNT_NAMES)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text is rejected if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of its words are
    in repeated 5-grams. Otherwise it is kept if its model score is at least ``min_score``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest | None:
    """Train a model on up to ``max_training_rows`` of ``labels`` (``doc_id``, ``quality`` 0 or 1), sampled by hash.

    Conflicting labels and labels with a null in either column are dropped, and duplicate rows count once.
    Returns None unless the sample contains both classes. With a model of None, every text scores 1.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            *exprs("min(quality) = 1 AS good", "min(quality) = max(quality) AS agreed")
        )
        .filter("agreed")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    training_data = (
        select_texts(docs)
        .join(broadcast(sampled_labels.select("doc_id", "good")), "doc_id")
        .mapInArrow(
            _compute_text_counts, f"doc_id bigint, good boolean, {_COUNTS_SCHEMA}"
        )
        .groupBy("doc_id", "good")
        .agg(*exprs(f"max(struct({listed(COUNT_NAMES)})) AS longest"))
        .select("doc_id", "good", "longest.*")
        .toArrow()
        .sort_by("doc_id")
    )
    is_good = np.asarray(training_data["good"], bool)
    if is_good.all() or not is_good.any():
        _log.warning(
            "the labels do not hold both good and bad texts; only the fixed quality rules will apply"
        )
        return None
    features = build_feature_matrix(
        {name: training_data[name].to_numpy() for name in COUNT_NAMES}
    )
    return fit_forest(
        features, is_good, [direction for *_, direction in FEATURES], config
    )


def assess_quality(
    docs: DataFrame, model: Forest | None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score each document and apply the quality rules.

    Returns ``doc_id``, the :mod:`censario.llm.statistics` counts, the model's ``score``, ``base_failed`` and ``kept``.
    Texts are split into words on ASCII whitespace. The ``min_score`` threshold is inclusive.

    The output has one row per input row, regardless of id, and is empty for empty input. Null and empty texts have
    zero counts and are rejected. Texts are never truncated, and other columns are ignored.
    """
    schema = f"doc_id bigint, {_COUNTS_SCHEMA}, score double, base_failed boolean, kept boolean"
    return select_texts(docs).mapInArrow(
        partial(_score_batches, model=model, rules=rules), schema
    )


def filter_by_quality(
    docs: DataFrame, model: Forest | None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, preserving all columns. Requires no shuffle."""

    @arrow_udf("boolean")
    def passes_quality_checks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch["kept"]
                for batch in _score_batches(
                    [pa.record_batch({"text": texts})], model, rules
                )
            ]
        )

    return docs.filter(passes_quality_checks(expr("coalesce(text, '')")))


def _compute_text_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            columns_except(batch, "text") | compute_text_counts(batch["text"])
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: Forest | None, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts = compute_text_counts(batch["text"])
        scores = (
            model.probability(build_feature_matrix(counts))
            if model
            else np.ones(batch.num_rows)
        )
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        fails_rules = (counts["n_words"] < rules.min_words) | is_repetitive
        result_columns = {
            "score": scores,
            "base_failed": fails_rules,
            "kept": ~fails_rules & (scores >= rules.min_score),
        }
        yield pa.record_batch(columns_except(batch, "text") | counts | result_columns)
