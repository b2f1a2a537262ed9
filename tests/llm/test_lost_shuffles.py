"""Test that corpus queries recover from repeated loss of all shuffle output."""

import pytest

from censario.llm import queries
from tests.support import assert_rows, collect_sorted_rows
from tests.test_lost_shuffles import losing_shuffles

QUERIES = [
    queries.token_file_contents,
    queries.benchmark_overlap,
    queries.jaccard_components,
    queries.spelling_variants,
    queries.importance_ranks,
    queries.toxicity_scores,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_is_unchanged_after_shuffle_output_loss(spark, data_root, query):
    expected = collect_sorted_rows(query(spark, f"{data_root}/sf0.001"))
    with losing_shuffles(spark, every_seconds=0.5):
        assert_rows(query(spark, f"{data_root}/sf0.001"), expected)
