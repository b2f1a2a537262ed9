import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from censario.llm.importance import (
    SamplingConfig,
    HashedNgrams,
    ImportanceModel,
    fit_importance,
    rank_by_importance,
    resample,
)
from censario.llm.queries import importance_ranks
from tests.llm.corpora import make_edge_case_rows, documents, prose, sample
from tests.support import assert_rows, collect_sorted_rows

RANK_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams(text, longest, buckets):
    words = split_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, longest + 1)
        for i in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]


def noise(doc_id):
    id_hash = int(
        sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
    )
    return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 4294967296)))


def reference_ranks(rows, target, longest=2, buckets=10_000, percent=25):
    features = [hash_ngrams(text, longest, buckets) for _, text in rows]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams(text, longest, buckets)
    )
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        n: math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * source_total
                / ((source_counts[n] + 1) * target_total)
            )
        )
        for n in source_counts
    }
    weights = [
        (
            sum(map(log_ratios.get, doc_features)) // len(doc_features)
            if doc_features
            else 0
        )
        for doc_features in features
    ]
    scores = [
        weight + noise(doc_id)
        for weight, (doc_id, _) in zip(weights, rows, strict=True)
    ]
    eligible = [n for n, (_, text) in enumerate(rows) if len(split_words(text)) >= 20]
    sampled = sorted(eligible, key=lambda n: (-scores[n], rows[n][0]))[
        : percent * len(eligible) // 100
    ]
    ranks = {n: rank for rank, n in enumerate(sampled, start=1)}
    return [
        (row[0], len(features[n]), weights[n], scores[n], ranks.get(n))
        for n, row in enumerate(rows)
    ]


def test_sample_ranks_match_reference(spark, data_dir, many_tasks):
    target = [text for (text,) in sample(data_dir, "benchmark", "text")]
    expected = reference_ranks(sample(data_dir, "documents", "doc_id", "text"), target)
    assert_rows(importance_ranks(spark, data_dir), expected)


@pytest.mark.parametrize("target", [[], [None, "", prose(905, 40), "ΟΔΟΣ 漢字 IT_S"]])
def test_edge_case_ranks_match_reference_with_trigrams(spark, target):
    rows = [
        *make_edge_case_rows(),
        (1, "".join(map(chr, range(300)))),
        (2, "a " * 19),
        (3, "A_" * 20),
    ]
    docs = documents(spark, rows)
    model = fit_importance(
        docs,
        documents(spark, list(enumerate(target))),
        HashedNgrams(longest=3, buckets=97),
    )
    ranked = rank_by_importance(docs, model, SamplingConfig(percent=80)).select(
        *RANK_COLUMNS
    )
    assert_rows(
        ranked, reference_ranks(rows, target, longest=3, buckets=97, percent=80)
    )


def test_breaks_score_ties_by_smallest_doc_id(spark, many_tasks):
    uniform_model = ImportanceModel(HashedNgrams(buckets=1), (0,))
    docs = documents(spark, [(doc_id, "word") for doc_id in range(2_000)])
    sampled = rank_by_importance(
        docs, uniform_model, SamplingConfig(percent=50, min_words=1)
    ).filter("rank IS NOT NULL")
    expected = sorted(range(2_000), key=lambda doc_id: (-noise(doc_id), doc_id))[:1_000]
    assert len(set(map(noise, expected))) < 900
    assert collect_sorted_rows(sampled.select("rank", "doc_id")) == list(
        enumerate(expected, start=1)
    )


def test_resample_prefers_target_domain_and_preserves_columns(spark):
    target_text = "tide harbour sail anchor " * 6
    other_text = "ledger invoice credit audit " * 6
    docs = documents(
        spark, [(n, target_text if n < 50 else other_text) for n in range(400)]
    )
    sampled = resample(
        docs,
        fit_importance(docs, documents(spark, [(0, target_text * 200)])),
        SamplingConfig(percent=10),
    )
    assert sampled.columns == docs.columns
    assert [row.text for row in sampled.collect()] == [target_text] * 40


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = fit_importance(empty_df, empty_df)
    assert set(model.gains) == {0}
    assert (
        rank_by_importance(empty_df, model).collect()
        == resample(empty_df, model).collect()
        == []
    )
