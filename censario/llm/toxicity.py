"""Score texts for toxicity with a model trained on confirmed toxic examples and unlabelled text.

Moderation confirms toxic texts but rarely non-toxic ones, so no text is treated as a negative example. Instead,
positives are contrasted with a sample of the whole corpus; see :mod:`censario.llm.positive_unlabelled`. The features
(``cues``) are edge n-grams: lowercased words and their prefixes. They are binary and not normalized by text length,
so benign padding cannot dilute toxic content.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr

from censario.functions.sql import exprs, literal
from censario.llm.batches import (
    Words,
    columns_except,
    lengths_to_offsets,
    slice_batches,
)
from censario.llm.frames import TEXT_HASH, stored, select_texts
from censario.llm.positive_unlabelled import (
    OptimizerConfig,
    LinearClassifier,
    NonNegativeRisk,
    Presence,
    fit_classifier,
)

THRESHOLD = 0.7
# Lengths of the prefixes taken from each word plus a trailing space. The longest covers any typical word in full.
NGRAM_LENGTHS = (4, 5, 6, 48)

_log = logging.getLogger(__name__)
_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_SAMPLE_NAMES = ("positive", "unlabelled")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimizer settings.

    Up to ``max_rows`` distinct toxic texts and ``max_rows`` unlabelled texts are sampled by hash, and their top
    ``max_cues`` n-grams become features. An n-gram's frequency in toxic texts must be at least ``min_evidence``
    standard deviations above the expected value, and its estimated precision must be at least ``min_precision``.
    """

    max_rows: int = 20_000
    max_cues: int = 2_048
    min_evidence: float = 3.0
    min_precision: float = 0.5
    descent: OptimizerConfig = OptimizerConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, its n-gram features (``cues``) in weight order, and its final training ``risk``."""

    cues: tuple[str, ...]
    classifier: LinearClassifier
    risk: float | None = None

    @classmethod
    def constant(cls, score: float) -> "ToxicityModel":
        with np.errstate(divide="ignore"):
            return cls(
                (),
                LinearClassifier(np.zeros(0), float(np.log(score) - np.log1p(-score))),
            )

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.classifier.probability(
            _extract_ngrams(texts, pa.array(self.cues, pa.string()))[1]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model with the documents labelled 1 as positives and all of ``docs`` as unlabelled data.

    ``labels`` has columns ``doc_id`` and ``toxic``. ``prior`` is the fraction of distinct texts that are toxic. If
    omitted, it is estimated from the labelled texts, assumed to be a random sample; this is the only use of 0 labels.

    Duplicate texts count once and are toxic if any copy is labelled toxic. Labels with nulls or no matching document
    are dropped. With no toxic texts, or a prior of 0 or 1, the result is a constant model that predicts the prior
    (0 if unknown). Other columns are ignored.
    """
    if prior is not None and not 0 <= prior <= 1:
        raise ValueError(f"a class prior is a share, and cannot be {prior}")
    hashed_docs = select_texts(docs).selectExpr("*", f"{TEXT_HASH} AS text_hash")
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*exprs("max(toxic) AS toxic"))
    )
    docs_with_labels = (
        hashed_docs.drop("text").distinct().join(doc_labels, "doc_id", "left")
    )
    distinct_texts = stored(
        docs_with_labels.groupBy("text_hash").agg(*exprs("max(toxic) AS toxic")),
        "distinct-texts",
    )
    toxic_rate, n_toxic, n_texts = distinct_texts.selectExpr(
        "avg(toxic)", "count_if(toxic = 1)", "count(*)"
    ).first()
    prior = (toxic_rate or 0.0) if prior is None else prior
    if not n_toxic or prior in (0, 1):
        _log.warning(
            "%d toxic texts and a prior of %g leave nothing to learn; all texts score alike",
            n_toxic,
            prior,
        )
        return ToxicityModel.constant(prior)

    sample = _sample_training_texts(hashed_docs, distinct_texts, config.max_rows)
    ngrams = _select_ngram_features(
        sample,
        min(n_toxic, config.max_rows),
        min(n_texts, config.max_rows),
        prior,
        config,
    )
    encoded_sample = sample.mapInArrow(
        partial(_encode_ngram_features, cues=ngrams),
        "text_hash bigint, positive boolean, unlabelled boolean, cues array<int>",
    )
    table = encoded_sample.toArrow().sort_by("text_hash").combine_chunks()
    coo_indices = (
        pc.list_parent_indices(table["cues"]).to_numpy(),
        pc.list_flatten(table["cues"]).to_numpy(),
    )
    features = Presence(*coo_indices, table.num_rows, len(ngrams))
    risk = NonNegativeRisk(
        *(np.asarray(table[name], bool) for name in _SAMPLE_NAMES), prior
    )
    classifier = fit_classifier(features, risk, config.descent)
    return ToxicityModel(ngrams, classifier, risk(classifier.probability(features)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and a ``toxic`` flag (``score >= threshold``), without a shuffle.

    The score depends only on the text, which is never truncated. A null or empty text has no features and gets the
    model's lowest score. There is one output row per input row regardless of id, so empty input gives empty output.
    Other columns are ignored.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    scored = select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")
    return scored.selectExpr("*", f"score >= {literal(float(threshold))} AS toxic")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`score_toxicity` would flag as toxic, keeping all columns."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([model.score(batch["text"]) for batch in batches])
        )

    return docs.filter(score(expr("coalesce(text, '')")) < threshold)


def _sample_training_texts(
    hashed_docs: DataFrame, distinct_texts: DataFrame, max_rows: int
) -> DataFrame:
    """Sample positive and unlabelled texts, returning one row per distinct text.

    Both samples take the lowest hashes, so they overlap and their sampling errors partly cancel.
    """
    pools = dict(
        zip(
            _SAMPLE_NAMES,
            (distinct_texts.filter("toxic = 1"), distinct_texts),
            strict=True,
        )
    )
    positive, unlabelled = (
        pool.orderBy("text_hash")
        .limit(max_rows)
        .selectExpr("text_hash", f"'{name}' AS pool")
        for name, pool in pools.items()
    )
    sampled_hashes = (
        positive.union(unlabelled)
        .groupBy("text_hash")
        .agg(*exprs(*(f"any(pool = '{name}') AS {name}" for name in pools)))
    )
    grouped_texts = hashed_docs.join(broadcast(sampled_hashes), "text_hash").groupBy(
        "text_hash", *_SAMPLE_NAMES
    )
    return stored(grouped_texts.agg(*exprs("min(text) AS text")), "toxicity-sample")


def _select_ngram_features(
    sample: DataFrame,
    n_positive: int,
    n_unlabelled: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[str, ...]:
    """Select n-grams that are overrepresented in toxic texts relative to the corpus, ranked by Poisson deviance."""
    expected_count = f"{n_positive} * (sum(unlabelled) + 0.5D) / {n_unlabelled + 1}"
    top_ngrams = (
        sample.mapInArrow(
            _count_ngrams, "cue string, positive bigint, unlabelled bigint"
        )
        .groupBy("cue")
        .agg(*exprs("sum(positive) AS seen", f"{expected_count} AS expected"))
        .filter(
            f"seen > greatest(expected, 1) AND {literal(prior)} * seen >= {config.min_precision} * expected"
        )
        .selectExpr(
            "cue", "2 * (seen * ln(seen / expected) - seen + expected) AS deviance"
        )
        .filter(f"deviance >= {config.min_evidence**2}")
        .orderBy(desc("deviance"), "cue")
        .limit(config.max_cues)
    )
    return tuple(row.cue for row in top_ngrams.collect())


def _extract_ngrams(
    texts: pa.Array, cues: pa.Array | None = None
) -> tuple[pa.Array, Presence]:
    """Return the n-gram vocabulary and a sparse binary matrix of the n-grams present in each text.

    The vocabulary is ``cues`` if given, otherwise all observed n-grams. Each distinct token is processed only once.
    """
    tokens = Words.between_spaces(texts)
    words = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary), _WORD_SEPARATOR_PATTERN
    )
    padded_words = pc.binary_join_element_wise(words.flatten(), " ", "")
    prefixes = pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, length) for length in NGRAM_LENGTHS]
    )
    if cues is None:
        cues = prefixes.filter(pc.not_equal(prefixes, " ")).unique()
    ids_by_word = (
        pc.index_in(prefixes, cues)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(NGRAM_LENGTHS), len(padded_words))
        .T
    )
    offsets = lengths_to_offsets((ids_by_word >= 0).sum(axis=1))[
        words.offsets.to_numpy()
    ]
    ids_by_text = tokens.spelt(
        pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids_by_word[ids_by_word >= 0]
        )
    )
    packed_indices = np.unique(
        ids_by_text.value_parent_indices().to_numpy() << 32
        | ids_by_text.flatten().to_numpy()
    )
    return cues, Presence(
        packed_indices >> 32, packed_indices & 0xFFFFFFFF, len(texts), len(cues)
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ngrams, features = _extract_ngrams(batch["text"])
        sample_masks = {
            name: np.asarray(batch[name], bool)[features.rows] for name in _SAMPLE_NAMES
        }
        counts = {
            name: np.bincount(features.columns[mask], minlength=len(ngrams))
            for name, mask in sample_masks.items()
        }
        yield pa.record_batch({"cue": ngrams, **counts})


def _encode_ngram_features(
    batches: Iterable[pa.RecordBatch], cues: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        _, features = _extract_ngrams(batch["text"], pa.array(cues, pa.string()))
        offsets = np.searchsorted(features.rows, np.arange(features.n_rows + 1))
        ngram_ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), features.columns.astype(np.int32)
        )
        yield pa.record_batch(columns_except(batch, "text") | {"cues": ngram_ids})
