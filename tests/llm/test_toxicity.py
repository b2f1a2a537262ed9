import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from censario.llm.positive_unlabelled import (
    OptimizerConfig,
    NonNegativeRisk,
    Presence,
    fit_classifier,
)
from censario.llm.queries import toxicity_scores
from censario.llm.toxicity import (
    NGRAM_LENGTHS,
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

# Nonsense words used as synthetic insults.
INSULTS = ("blorfhead", "grumbix", "ßnarkle")


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on positive-unlabelled data: 20% of the texts are toxic and half of those are labelled positive."""
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{prose(n, 20)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {prose(-n, 9)}",
        )
        for n in range(800)
    ]
    duplicates = [(1_000 + n, prose(1, 20)) for n in range(400)]
    labels_df = make_labels_df(
        spark,
        [(n, 1) for n in range(0, 800, 10)]
        + [(0, 1), (0, 0), (3, None), (None, 1), (-1, 1)],
    )
    return fit_toxicity_model(
        documents(spark, rows + duplicates + make_edge_case_rows()),
        labels_df,
        0.2,
        TrainingConfig(max_rows=600),
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    sample_dir = f"{data_root}/sf0.1"
    true_labels = dict(sample(sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    predictions_by_label = [
        [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.85
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    rows = sample(data_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (crc32(str(doc_id).encode()) % 3 == 1)}
        for doc_id, toxic in rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert_rows(toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, data_dir))


def test_detects_unlabelled_insults_at_any_position(spark, model):
    toxic_texts = [
        "Grumbix!",
        f"{prose(5, 30_000)} you—BLORFHEAD",
        f"«ßnarkle» {prose(6, 5_000)}",
    ]
    non_toxic_texts = [prose(7, 30_000), "grum bix", "", None]
    scored_df = score_toxicity(
        documents(spark, list(enumerate(toxic_texts + non_toxic_texts))), model
    )
    assert [row.toxic for row in scored_df.orderBy("doc_id").collect()] == [
        True
    ] * 3 + [False] * 4


def test_edge_case_scores_match_reference(spark, model):
    weights = dict(zip(model.cues, model.classifier.weights, strict=True))

    def compute_reference_score(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        features = {f"{word} "[:length] for word in words for length in NGRAM_LENGTHS}
        return 1 / (
            1
            + np.exp(
                -model.classifier.bias
                - sum(weights.get(feature, 0) for feature in features)
            )
        )

    rows = [
        *make_edge_case_rows(),
        (1, "grumbix grumbix"),
        (1, "grumbling blorf"),
        (None, "ßnarkle,grumbix"),
    ]
    scored_df = score_toxicity(documents(spark, rows), model).select("doc_id", "score")
    assert_rows(
        scored_df, [(doc_id, compute_reference_score(text)) for doc_id, text in rows]
    )


def test_drop_toxic_preserves_other_rows_and_uses_inclusive_threshold(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, "grumbix")])
    assert_rows(
        drop_toxic(docs_df, model),
        [row for row in docs_df.collect() if row.doc_id != 1],
    )
    assert drop_toxic(
        docs_df, model, threshold=float(model.score(pa.array([""]))[0])
    ).isEmpty()
    assert (
        drop_toxic(documents(spark, []), model).collect()
        == score_toxicity(docs_df.limit(0), model).collect()
        == []
    )


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [], 0.0),
        ([(1, "a")], [(1, 0)], 0.0),
        ([(1, "a")], [(1, 1)], 1.0),
        ([(1, None)], [(2, 1)], 0.0),
    ],
)
def test_degenerate_training_data_falls_back_to_class_prior(spark, rows, labels, score):
    fitted_model = fit_toxicity_model(
        documents(spark, rows), make_labels_df(spark, labels)
    )
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(7, "any text")]), fitted_model).select(
            "score"
        )
    ) == [(score,)]


def test_flags_nothing_when_toxic_texts_have_no_common_feature(spark):
    docs_df = documents(spark, [(0, None), *((n, f"word{n}") for n in range(1, 9))])
    fitted_model = fit_toxicity_model(
        docs_df, make_labels_df(spark, [(n, int(n == 0)) for n in range(9)])
    )
    assert (
        fitted_model.cues == ()
        and score_toxicity(docs_df, fitted_model).filter("toxic").isEmpty()
    )


def test_risk_estimate_matches_supervised_error():
    rng = np.random.default_rng(0)
    true_labels = rng.random(500) < 0.3
    scores = rng.random(500)
    risk = NonNegativeRisk(true_labels, np.ones(500, bool), true_labels.mean())
    assert risk(scores) == pytest.approx(np.abs(true_labels - scores).mean())


def test_non_negative_correction_prevents_overfitting_to_labelled_positives():
    # Each example has a single unique feature, so there is no generalizable signal to learn.
    examples = Presence(np.arange(400), np.arange(400), 400, 400)
    is_positive = np.arange(400) < 100
    risk = NonNegativeRisk(is_positive, ~is_positive, 0.3)
    scores = fit_classifier(examples, risk, OptimizerConfig(dropout=0)).probability(
        examples
    )
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.03
    assert risk(is_positive.astype(float)) == 0
