import random
from itertools import combinations

import pytest

from censario.llm import set_join
from censario.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from censario.llm.set_join import find_similar_sets, choose_size_boundary
from tests.llm.corpora import make_edge_case_rows, documents, prose
from tests.support import assert_rows, make_df


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1) if words else 0)
    )


def links_among(sets, threshold):
    for (left_id, left), (right_id, right) in combinations(sets, 2):
        overlap = len(left & right)
        if (
            overlap
            and (jaccard := overlap / (len(left) + len(right) - overlap)) >= threshold
        ):
            yield left_id, right_id, jaccard


def make_near_duplicates():
    """Generate groups of texts by editing earlier versions, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(4), []
    for seed, length in enumerate([1, 3, 6, 9, 14, 22, 30, 45, 70, 120]):
        versions = [prose(seed, length).split()]
        for _ in range(24):
            words = list(rng.choice(versions))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["a", "A", "b", "É", "é"], k=rng.randint(0, 2)
            )
            versions.append(words)
        texts += [rng.choice([" ", "\n\t"]).join(words) for words in versions]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(boundary=25, tile_tokens=200),
        SimilarityConfig(2, 0.5, boundary=10**6),
    ],
)
def test_groups_match_brute_force(spark, many_tasks, likeness):
    rows = make_near_duplicates() + make_edge_case_rows() + [(None, prose(905, 41))]
    rows += [(950, prose(908, 59_000))] if likeness.boundary != 10**6 else []
    sets = [make_shingles(text, likeness.width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right, _ in links_among(enumerate(sets), likeness.threshold):
        for member in (merged := groups[left] | groups[right]):
            groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    actual = find_duplicate_groups(documents(spark, rows), likeness).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows(
        actual,
        list(zip([row[0] for row in rows], map(len, sets), component_ids, strict=True)),
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicates()
    min_id_by_set = {make_shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    expected = list(
        links_among(
            sorted((doc_id, shingles) for shingles, doc_id in min_id_by_set.items()),
            0.75,
        )
    )
    assert any(jaccard == 0.75 for *_, jaccard in expected)
    assert_rows(
        find_similar_pairs(
            documents(spark, rows),
            SimilarityConfig(3, 0.75, boundary=20, tile_tokens=300),
        ),
        expected,
    )


def test_edge_count_is_linear_for_large_near_duplicate_group(spark):
    rows = [
        (n, [*(token for token in range(60) if token != n % 60), 1_000 + n])
        for n in range(1_500)
    ]
    edges = find_similar_sets(
        make_df(spark, "set_id bigint, tokens array<bigint>", rows),
        SimilarityConfig().ratio,
        spanning=True,
    )
    assert len(rows) - 1 <= edges.count() <= 3 * len(rows)


def run_tiled_join(spark, monkeypatch, sets, **options):
    """Run the set similarity join and return its edges, plus the number of rows and tokens sent to tiles."""
    tiles, original_tiles = [], set_join._tiles
    with monkeypatch.context() as patched:
        patched.setattr(
            set_join,
            "_tiles",
            lambda *args: tiles.append(original_tiles(*args)) or tiles[-1],
        )
        sets_df = make_df(
            spark,
            "set_id bigint, tokens array<bigint>",
            [(n, sorted(tokens)) for n, tokens in enumerate(sets)],
        )
        edges = find_similar_sets(sets_df, SimilarityConfig().ratio, **options)
    return (
        edges,
        *tiles[0]
        .selectExpr("count(*)", "sum(size(coalesce(difference, tokens)))")
        .first(),
    )


def test_tile_rows_scale_linearly_with_template_variants(spark, monkeypatch):
    def count_tile_rows(size):
        # Non-adjacent variants have a Jaccard similarity of 0.78, while each is similar to the base template.
        variants = [
            {
                *range(100),
                *(1_000 + (7 * n + offset) % (7 * size) for offset in range(14)),
            }
            for n in range(size)
        ]
        return run_tiled_join(
            spark,
            monkeypatch,
            [set(range(100)), set(range(99)), *variants],
            tile_tokens=4_000,
        )[1]

    assert count_tile_rows(1_200) <= 2.2 * count_tile_rows(600)


def test_template_variants_are_delta_encoded_without_losing_edges(spark, monkeypatch):
    rng = random.Random(9)
    sets = [
        {*rng.sample(range(200), 188), *rng.sample(range(1_000, 3_000), 12)}
        for _ in range(400)
    ]
    sets += [
        {*rng.sample(range(100), 94), *rng.sample(range(200, 290), 85)}
        for _ in range(40)
    ]
    edges, n_rows, n_tokens = run_tiled_join(spark, monkeypatch, sets)
    actual = edges.selectExpr(
        "least(source, target)", "greatest(source, target)", "jaccard"
    ).distinct()
    assert_rows(actual, list(links_among(enumerate(sets), 0.8)))
    assert n_tokens < n_rows * 200 / 2


def test_finds_similar_pairs_in_edge_case_rows(spark):
    pairs = find_similar_pairs(
        documents(spark, [*make_edge_case_rows(), (None, prose(905, 41))])
    )
    assert_rows(pairs, [(905, None, 36 / 37)])
    assert find_similar_pairs(documents(spark, [])).collect() == []


def test_size_boundary_increases_with_scan_cost(spark):
    def compute_boundary(postings_per_token):
        rows = [
            (size, size // 5 + 1, postings_per_token * (size // 5 + 1))
            for size in (4, 10, 40, 400)
        ]
        return choose_size_boundary(
            make_df(spark, "size bigint, prefix bigint, listed bigint", rows)
        )

    assert [
        compute_boundary(postings_per_token) for postings_per_token in (2, 1_000, 5_000)
    ] == [5, 11, 41]


def test_keeps_one_row_per_duplicate_group(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (999, prose(907, 36)), (3, prose(904, 31))]
    )
    expected = [
        row
        for row in docs.collect()
        if row.doc_id != 999 and row.text != prose(904, 30)
    ]
    expected.remove(next(row for row in expected if row.doc_id == 905))
    assert_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
