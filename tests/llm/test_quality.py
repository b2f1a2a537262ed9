import re
from collections import Counter

import numpy as np
import pytest

from censario.llm.quality import (
    QualityRules,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from censario.llm.queries import quality_verdicts, read_corpus
from censario.llm.trees import fit_forest
from tests.llm.corpora import make_edge_case_rows, documents, prose, sample
from tests.support import assert_rows, make_df

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference(spark):
    texts = [
        "a " * 6,
        "a b\n \na b\n \na b \n#|<",
        *(f"a b c d e {prose(1, n)} a b c d e" for n in (39, 40)),
    ]
    rows = make_edge_case_rows() + list(enumerate([*texts, prose(2, 9), prose(2, 10)]))
    assert_rows(
        assess_quality(documents(spark, rows), None).select(*COUNT_COLUMNS),
        [reference_counts(*row) for row in rows],
    )


def test_sample_counts_match_reference(spark, data_dir):
    expected = [
        reference_counts(*row)
        for row in sample(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows(quality_verdicts(spark, data_dir).select(*COUNT_COLUMNS), expected)


def test_model_predicts_held_out_labels(spark, data_root):
    docs, labels = (
        read_corpus(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, labels.filter("doc_id % 2 = 0"), max_training_rows=1_500
    )
    predictions = (
        assess_quality(docs, model)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    keep_rates = dict(
        predictions.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + features[:, 0]
        - np.sin(9 * features[:, 1])
        - features[:, 1]
        > features[:, 2]
    )
    constrained = fit_forest(features, labels, [1, -1, 0])
    unconstrained = fit_forest(features, labels, [0, 0, 0])

    def get_min_delta(forest, feature, direction):
        sweep = np.repeat(features[:40], 50, axis=0)
        sweep[:, feature] = np.tile(np.linspace(0, 1, 50), 40)
        return (direction * np.diff(forest.probability(sweep).reshape(40, 50))).min()

    assert (
        get_min_delta(constrained, 0, 1) >= -1e-12
        and get_min_delta(constrained, 1, -1) >= -1e-12
    )
    assert get_min_delta(unconstrained, 0, 1) < -0.1
    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.95


@pytest.mark.parametrize(
    "labels", [[], [(905, 1), (906, None), (None, 0), (908, 0), (908, 1), (5, 0)]]
)
def test_fit_returns_none_without_both_label_classes(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    assert (
        fit_quality_model(docs, make_df(spark, "doc_id bigint, quality int", labels))
        is None
    )


def test_filter_preserves_rows_and_min_score_is_inclusive(spark):
    docs = documents(spark, make_edge_case_rows())
    expected = [
        row for row in docs.collect() if not reference_counts(row.doc_id, row.text)[-1]
    ]
    assert_rows(filter_by_quality(docs, None, QualityRules(min_score=1.0)), expected)
    assert (
        filter_by_quality(documents(spark, []), None).collect()
        == assess_quality(documents(spark, []), None).collect()
        == []
    )
