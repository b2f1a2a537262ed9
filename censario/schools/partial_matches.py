"""Match addresses to streets by token overlap, tolerating differences such as an omitted title or an extra word.

Words are weighted by inverse document frequency, ``ln(1 + N / n)``, where ``n`` of the gazetteer's ``N`` valid rows
contain the word. Rows in a town with the same set of words count as one street. The top candidate is accepted only if
both its score and its margin over the second best are high enough, since a false match is worse than no match.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from censario.functions.numbers import ratio
from censario.functions.sql import unpivot_records, exprs, literal, literals
from censario.functions.text import upper_without_accents
from censario.operators.joins import join_aggregated_lookup
from censario.operators.weighted_sets import find_similar_sets
from censario.schools.geocoding import TOWN_KEY_EXPR
from censario.sources.folders import checkpoint

# Words commonly added before or after an official street name. Evaluation trials inject one of them.
NOISE_WORDS = (
    "ANTIGA",
    "CENTRO",
    "DOUTOR",
    "FUNDOS",
    "MUNICIPAL",
    "NOVA",
    "PROFESSOR",
    "VELHA",
)

_DIGITS_EXPR = "regexp_replace(endereco, '[^0-9]+', '') AS digits"


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum score, and minimum margin over the second-best candidate, required to accept a match."""

    min_score: float = 0.4
    min_margin: float = 0.1


def street_words(text: str) -> str:
    """Tokenise into sorted, distinct, unaccented upper-case words of two or more letters. Null gives an empty array."""
    return f"sort_array(array_distinct(regexp_extract_all(coalesce({upper_without_accents(text)}, ''), '[A-Z]{{2,}}', 0)))"


def build_street_requests(geocoded: DataFrame) -> DataFrame:
    """Build :func:`match_streets` requests for schools without a ``place_id``. The input must have ``ds_endereco``."""
    words_expr = f"{street_words('ds_endereco')} AS words"
    return geocoded.filter("place_id IS NULL").selectExpr(
        "co_entidade", TOWN_KEY_EXPR, words_expr, _DIGITS_EXPR
    )


def build_evaluation_requests(geocoded: DataFrame) -> DataFrame:
    """Build labelled requests for each exactly matched school: one with a street word dropped, one with a word added.

    Each has its ``trial`` name and the ground truth in ``true_words``. A hash of the school code selects the word.
    """

    def pick_word(words: str) -> str:
        return f"get({words}, int(pmod(xxhash64(co_entidade), greatest(size({words}), 1))))"

    noise_word = pick_word(f"array_except(array({literals(NOISE_WORDS)}), typed)")
    trials = [
        {
            "trial": "'word dropped'",
            "words": f"if(size(typed) > 1, array_remove(typed, {pick_word('typed')}), NULL)",
        },
        {
            "trial": "'word added'",
            "words": f"if({noise_word} IS NULL, NULL, sort_array(array_append(typed, {noise_word})))",
        },
    ]
    word_exprs = (
        f"{street_words('ds_endereco')} AS typed",
        f"{street_words('endereco')} AS true_words",
    )
    return (
        geocoded.filter("place_id IS NOT NULL")
        .selectExpr("co_entidade", TOWN_KEY_EXPR, _DIGITS_EXPR, *word_exprs)
        .filter("size(typed) > 0")
        .selectExpr("* EXCEPT (typed)", unpivot_records(trials))
        .filter("words IS NOT NULL")
    )


def match_streets(
    requests: DataFrame,
    places: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add ``score``, ``margin`` and ``verdict`` to each request (``co_entidade``, ``town``, ``words``, ``digits``).

    The verdict is ``none``, ``ambiguous`` or ``matched``. Only matches have ``street_words``, plus the ``place_id``,
    ``lat`` and ``lon`` of the street's first row with the request's digits, falling back to its first row overall.
    """
    requests = checkpoint(requests)
    address_exprs = (
        TOWN_KEY_EXPR,
        f"{street_words('endereco')} AS words",
        _DIGITS_EXPR,
    )
    places = checkpoint(
        places.selectExpr(
            *address_exprs, "place_id AS id", "struct(place_id, lat, lon) AS place"
        )
    )
    n_places = places.count()
    word_groups = places.selectExpr("explode(words) AS word").groupBy("word")
    idf_weights = word_groups.agg(*exprs(f"ln(1 + {n_places} / count(*)) AS weight"))
    best_score = "matches[0].score"
    second_score = "coalesce(get(matches, 1).score, 0)"
    score_exprs = (
        f"round({best_score}, 9) AS score",
        f"round({best_score} - {second_score}, 9) AS margin",
    )
    best_matches = (
        find_similar_sets(
            requests,
            places,
            ["town"],
            idf_weights,
            default_weight=math.log(1 + n_places),
        )
        .selectExpr("town", "words", "matches[0].id AS id", *score_exprs)
        .join(places.selectExpr("id", "struct(words, place) AS street"), "id")
    )
    agg_exprs = [
        "coalesce(min(score), 0) AS score",
        "coalesce(min(margin), 0) AS margin",
        "min(street) AS street",
    ]
    verdict_expr = f"""CASE
        WHEN street IS NULL OR score < {literal(float(thresholds.min_score))} THEN 'none'
        WHEN margin < {literal(float(thresholds.min_margin))} THEN 'ambiguous'
        ELSE 'matched'
    END"""
    classified = checkpoint(
        join_aggregated_lookup(
            requests,
            best_matches,
            ["town", "words"],
            agg_exprs,
            spread_by="co_entidade",
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            "* EXCEPT (street)", "if(verdict = 'matched', street, NULL) AS street"
        )
        .selectExpr(
            "* EXCEPT (street)",
            "street.words AS street_words",
            "street.place AS first_place",
        )
    )
    address_lookup = places.selectExpr(
        "town", "words AS street_words", "digits", "place"
    )
    return (
        join_aggregated_lookup(
            classified,
            address_lookup,
            ["town", "street_words", "digits"],
            ["min(place) AS house"],
            spread_by="co_entidade",
        )
        .selectExpr("*", "coalesce(house, first_place) AS place")
        .selectExpr(
            *requests.columns, "verdict", "score", "margin", "street_words", "place.*"
        )
    )


def build_evaluation_report(matches: DataFrame) -> DataFrame:
    """Compute match counts, precision and recall per ``trial`` from the output of :func:`match_streets`."""
    count_exprs = [
        f"count_if(verdict = '{verdict}') AS n_{verdict}"
        for verdict in ("matched", "ambiguous")
    ]
    return (
        matches.filter("trial IS NOT NULL")
        .groupBy("trial")
        .agg(
            *exprs(
                "count(*) AS n_schools",
                *count_exprs,
                "count_if(street_words = true_words) AS n_right",
            )
        )
        .selectExpr(
            "*",
            f"{ratio('n_right', 'n_matched')} AS precision",
            f"{ratio('n_right', 'n_schools')} AS recall",
        )
    )
