"""Test partial street name matching using synthetic towns and streets."""

import math
import random

import pytest

from censario.operators import weighted_sets
from censario.operators.weighted_sets import SearchConfig, find_similar_sets
from censario.plans import schools
from tests.support import assert_rows, make_df, collect_sorted_rows, write_sources

STREETS = [
    "RUA DOUTOR JOÃO PEÇANHA, 10",
    "Rua Doutor Joao Pecanha, 25",
    "RUA SANTA RITA, 1",
    "RUA SANTA CLARA, 1",
    "RUA DOUTOR LIMA, 7",
]
INPUT_ADDRESSES = {
    1: ("Rua João Peçanha", "25"),
    2: ("RUA VELHA DOUTOR JOAO PECANHA", "999"),
    3: ("RUA SANTA", "1"),
    4: ("RUA DAS FLORES", None),
    5: (None, None),
    6: ("RUA DOUTOR LIMA", "7"),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    school = {
        "nu_ano_censo": 2021,
        "tp_situacao_funcionamento": 1,
        "no_municipio": "São Tomé",
        "no_uf": "Sul",
    }
    place = {"city": "São Tomé", "state_name": "Sul", "country": "Brazil", "lon": 0.0}
    places = [
        place | {"place_id": n, "street": street, "lat": n / 10}
        for n, street in enumerate(STREETS, start=1)
    ]
    return write_sources(
        tmp_path_factory.mktemp("streets"),
        schools=[
            school | {"co_entidade": n, "ds_endereco": street, "nu_endereco": number}
            for n, (street, number) in INPUT_ADDRESSES.items()
        ],
        gazetteer=[
            *places,
            place
            | {"place_id": 0, "street": "RUA DAS FLORES", "city": "Outra", "lat": 9.0},
        ],
    )


def weight(*doc_frequencies):
    return sum(math.log(1 + 6 / n) for n in doc_frequencies)


def test_tolerates_missing_and_extra_words_and_rejects_ambiguous_matches(
    spark, folder, staged
):
    pecanha_weight = weight(6, 3, 2, 2)
    lima_weight = weight(6, 3, 1)
    missing_word_score = weight(6, 2, 2) / pecanha_weight
    extra_word_score = pecanha_weight / (pecanha_weight + weight(1))
    flores_score = weight(6) / (lima_weight + weight(1, 1))
    santa_score = weight(6, 2) / weight(6, 2, 1)
    expected = [
        (
            1,
            "matched",
            missing_word_score,
            missing_word_score - weight(6) / (lima_weight + weight(2, 2)),
            2,
            0.2,
            0.0,
        ),
        (
            2,
            "matched",
            extra_word_score,
            extra_word_score - weight(6, 3) / (pecanha_weight + weight(1, 1)),
            1,
            0.1,
            0.0,
        ),
        (3, "ambiguous", santa_score, 0.0, None, None, None),
        (
            4,
            "none",
            flores_score,
            flores_score - weight(6) / weight(6, 2, 1, 1, 1),
            None,
            None,
            None,
        ),
        (5, "none", 0.0, 0.0, None, None, None),
    ]
    assert_rows(schools.geocode_partial(spark, folder, staged.folder), expected)
    # The "word dropped" trial removes LIMA from the only exact match, leaving RUA DOUTOR ambiguous between two streets.
    trials = staged.read("partial_match_trials").select(
        "trial", "n_schools", "n_ambiguous", "n_right", "precision"
    )
    assert collect_sorted_rows(trials) == [
        ("word added", 1, 0, 1, 1.0),
        ("word dropped", 1, 1, 0, None),
    ]


def test_thresholds_are_configurable_and_ties_resolve_to_first_place_id(spark, folder):
    result = schools.geocode_partial(spark, folder, min_score=0, min_margin=0).select(
        "co_entidade", "place_id"
    )
    assert collect_sorted_rows(result) == [(1, 2), (2, 1), (3, 3), (4, 5), (5, None)]


def test_match_trials_meet_precision_and_recall_targets(spark, data_dir, staged):
    schools.geocode_partial(spark, data_dir, staged.folder)
    trials = {row.trial: row for row in staged.read("partial_match_trials").collect()}
    assert all(
        trial.n_schools > 100 and trial.precision > 0.95 for trial in trials.values()
    )
    assert trials["word added"].recall > 0.9 and trials["word dropped"].recall > 0.6


def _make_random_sets(spark, rng, size, vocabulary, lengths):
    def sample_words():
        frequencies = [word_weight**-3 for word_weight in vocabulary.values()]
        return sorted(
            set(rng.choices(list(vocabulary), frequencies, k=rng.choice(lengths)))
        )

    query_rows = [
        (rng.choice(["capital", "capital", "village", None]), sample_words())
        for _ in range(size)
    ]
    reference_rows = [
        (rng.choice(["capital"] * 9 + ["village", None]), sample_words(), n)
        for n in range(size)
    ]
    schema = "town string, words array<string>"
    weights = make_df(spark, "word string, weight double", vocabulary.items())
    input_dfs = make_df(spark, schema, query_rows), make_df(
        spark, f"{schema}, id bigint", reference_rows
    )
    return query_rows, reference_rows, (*input_dfs, ["town"], weights)


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(max_holders=2, max_common=3)],
    ids=["usual", "long sets"],
)
def test_top_two_results_match_brute_force(spark, many_tasks, search):
    vocabulary = {f"W{n}": 1 + n // 2 / 8 for n in range(60)}
    query_rows, reference_rows, args = _make_random_sets(
        spark, random.Random(2), 400, vocabulary, [0, 1, 2, 3, 3, 4, 6, 25]
    )
    streets = {
        (town, tuple(words)): n for town, words, n in reversed(reference_rows) if town
    }
    expected = []
    for town, words in {(town, tuple(words)) for town, words in query_rows}:
        scores = [
            (
                sum(map(vocabulary.get, {*words} & {*ref_words}))
                / sum(map(vocabulary.get, {*words, *ref_words})),
                n,
            )
            for (ref_town, ref_words), n in streets.items()
            if ref_town == town and {*words} & {*ref_words}
        ]
        top_matches = sorted(scores, key=lambda match: (-match[0], match[1]))[:2]
        expected += [
            (town, list(words), rank, n, score)
            for rank, (score, n) in enumerate(top_matches)
        ]
    result = find_similar_sets(*args, 9.0, search=search).selectExpr(
        "town", "words", "posexplode(matches)"
    )
    assert_rows(result.select("town", "words", "pos", "col.*"), expected)


def test_comparisons_per_street_stay_bounded_in_large_city(spark, monkeypatch):
    candidate_dfs = []
    original_by_signature = weighted_sets._by_signature
    monkeypatch.setattr(
        weighted_sets,
        "_by_signature",
        lambda *args: candidate_dfs.append(original_by_signature(*args))
        or candidate_dfs[-1],
    )
    streets = spark.range(20_000).selectExpr(
        "'city' AS town", "id", "'A' || id % 150 AS a", "'B' || id DIV 150 AS b"
    )
    query_df, reference_df = (
        streets.selectExpr("*", f"array(a, b, {common_words}) AS words")
        for common_words in ("'RUA', 'VELHA'", "'RUA'")
    )
    result = find_similar_sets(
        query_df,
        reference_df,
        ["town"],
        make_df(spark, "word string, weight double", []),
        1.0,
    )
    assert collect_sorted_rows(result.groupBy("matches.score").count()) == [
        ([0.75, 0.4], 20_000)
    ]
    assert candidate_dfs[0].count() <= 14 * 20_000
