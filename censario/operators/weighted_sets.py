"""Exact top-k search over word sets by weighted Jaccard similarity, without an all-pairs comparison.

Joining on single words would pair every street in a city with every other through a word such as "RUA". Instead, only
rare words retrieve every reference set that contains them. For a combination of *common* words, only the reference
sets with the lowest total weight that contain it are candidates: a set that shares just those words with the query
cannot outscore a lower-weight set that shares at least as much.

A set with too many common words to enumerate their combinations is compared with every set that shares a word with it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from censario.functions.sql import exprs, listed, literal
from censario.operators.joins import (
    join_salted,
    join_aggregated_lookup,
    with_group_aggregates,
)
from censario.sources.folders import checkpoint


@dataclass(frozen=True)
class SearchConfig:
    """Search thresholds, which affect performance only. A word is common in a group if more than ``max_holders``
    reference sets contain it. Combinations are enumerated for sets with up to ``max_common`` common words.
    """

    max_holders: int = 32
    max_common: int = 8


def find_similar_sets(
    query_sets: DataFrame,
    reference_sets: DataFrame,
    keys: Sequence[str],
    weights: DataFrame,
    default_weight: float,
    top: int = 2,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each distinct query set (``keys``, ``words``) with its ``top`` reference ``matches`` on the same keys.

    ``words`` is a sorted array without duplicates, and reference sets also have an ``id``. ``weights`` maps a ``word``
    to a positive ``weight``. Each match has an ``id`` and a ``score``: the weight of the intersection divided by that
    of the union. Matches are ordered by descending score, then by id. Identical reference sets are deduplicated to the
    smallest id. Query sets that have a null key or share no word with any reference set are omitted.
    """
    sets = checkpoint(
        _build_set_profiles(
            query_sets, reference_sets, keys, weights, default_weight, search
        )
    )
    queries = sets.filter("wanted").selectExpr(
        *keys, "rare", "common", "struct(serial, terms, total) AS request"
    )
    entries = sets.filter("id IS NOT NULL").selectExpr(
        *keys, "rare", "common", "struct(total, id, terms.word) AS entry"
    )
    is_long = f"size(common) > {search.max_common}"
    pairs = _by_signature(queries, entries, keys, is_long, top)
    if not sets.filter(is_long).isEmpty():
        for rows, long_sets in [
            (queries, entries.filter(is_long)),
            (entries.filter(f"NOT {is_long}"), queries.filter(is_long)),
        ]:
            pairs = pairs.unionByName(_join_on_common_word(rows, long_sets, keys))

    shared_weight = _total_weight_expr(
        "filter(request.terms, term -> array_contains(entry.word, term.word))"
    )
    # Round so that scores differing only by floating-point summation order are treated as ties.
    sort_key = "struct(-round(score, 12) AS shortfall, id, score) AS found"
    # Spark pushes the rank limit below the shuffle, so each task sends only its local top matches.
    top_matches = (
        pairs.selectExpr(
            "request.serial",
            "entry.id",
            f"{shared_weight} AS shared",
            "request.total + entry.total AS summed",
        )
        .selectExpr("serial", "id", "shared / (summed - shared) AS score")
        .selectExpr("serial", sort_key)
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY serial ORDER BY found) AS place"
        )
        .filter(f"place <= {top}")
        .groupBy("serial")
        .agg(
            *exprs(
                "transform(sort_array(collect_set(found)), one -> struct(one.id, one.score)) AS matches"
            )
        )
    )
    return sets.join(top_matches, "serial").selectExpr(
        *keys, "terms.word AS words", "matches"
    )


def _build_set_profiles(
    query_sets: DataFrame,
    reference_sets: DataFrame,
    keys: Sequence[str],
    weights: DataFrame,
    default_weight: float,
    search: SearchConfig,
) -> DataFrame:
    """Return each distinct set with its weighted ``terms``, their ``total``, and its ``rare`` and ``common`` words.

    A word that appears on only one side is neither rare nor common, since it cannot produce a candidate pair.
    """
    queries = query_sets.selectExpr(*keys, "words", "true AS wanted")
    postings = checkpoint(
        queries.unionByName(
            reference_sets.selectExpr(*keys, "words", "false AS wanted", "id"),
            allowMissingColumns=True,
        )
        .dropna(subset=list(keys))
        .groupBy(*keys, "words")
        .agg(*exprs("any(wanted) AS wanted", "min(id) AS id"))
        .selectExpr("*", "monotonically_increasing_id() AS serial")
        .selectExpr("* EXCEPT (words)", "explode(words) AS word")
    )
    with_counts = with_group_aggregates(
        postings,
        [*keys, "word"],
        ["if(any(wanted), count(id), 0) AS holders"],
        "serial",
    )
    weight = f"coalesce(min(weight), {literal(float(default_weight))}) AS weight"
    return (
        join_aggregated_lookup(
            checkpoint(with_counts), weights, ["word"], [weight], spread_by="serial"
        )
        .groupBy("serial", *keys, "wanted", "id")
        .agg(*exprs("sort_array(collect_list(struct(word, weight, holders))) AS terms"))
        .selectExpr(
            "*",
            f"{_total_weight_expr('terms')} AS total",
            f"filter(terms, term -> term.holders BETWEEN 1 AND {search.max_holders}).word AS rare",
            f"filter(terms, term -> term.holders > {search.max_holders}).word AS common",
        )
    )


def _total_weight_expr(terms: str) -> str:
    return f"aggregate({terms}, 0D, (so_far, one) -> so_far + one.weight)"


def _by_signature(
    asking: DataFrame, offered: DataFrame, keys: Sequence[str], is_long: str, top: int
) -> DataFrame:
    """Pair each ``request`` with entries sharing a rare word and the lowest-weight ones per common-word combination."""
    masks = f"slice(sequence(0, shiftleft(1, if({is_long}, 0, size(common))) - 1), 2, {2**30})"
    combinations = f"transform({masks}, mask -> filter(common, (word, place) -> bit_get(mask, place) = 1))"
    singletons = "transform(rare, word -> array(word))"
    window_spec = f"PARTITION BY {listed([*keys, 'signature'])} ORDER BY round(entry.total, 10), entry.id"
    top_entries = (
        offered.selectExpr(*keys, "entry", f"explode({combinations}) AS signature")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(f"place <= {top}")
    )
    postings = offered.selectExpr(
        *keys, "entry", f"explode({singletons}) AS signature"
    ).union(top_entries.drop("place"))
    probes = asking.selectExpr(
        *keys, "request", f"explode(concat({singletons}, {combinations})) AS signature"
    )
    candidates = join_aggregated_lookup(
        probes,
        postings,
        [*keys, "signature"],
        ["collect_list(entry) AS entries"],
        "request.serial",
    )
    return candidates.selectExpr("request", "explode(entries) AS entry")


def _join_on_common_word(
    rows: DataFrame, few: DataFrame, keys: Sequence[str]
) -> DataFrame:
    rows, few = (
        side.selectExpr("* EXCEPT (rare, common)", "explode(common) AS word")
        for side in (rows, few)
    )
    return join_salted(
        rows, few.hint("merge"), [*keys, "word"], "inner", spread_by="*"
    ).select("request", "entry")
