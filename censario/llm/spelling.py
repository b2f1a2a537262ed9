"""Grouping the spellings of a word: a rare word points to a far more frequent one that is a single edit away."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from censario.functions.sql import unpivot_records, exprs, literal
from censario.llm.frames import ascii_lower, stored
from censario.llm.near_words import ReductionConfig, find_single_edit_pairs
from censario.operators.joins import join_aggregated_lookup


@dataclass(frozen=True)
class WordRules:
    """Tokenization and filtering rules for building a vocabulary.

    Words are maximal runs of the character class ``letters``, with A to Z lowercased. Only words with at least
    ``min_length`` code points and ``min_count`` occurrences are included.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 6
    min_count: int = 5


def count_words(docs: DataFrame, rules: WordRules = WordRules()) -> DataFrame:
    """Return the corpus vocabulary: each ``word`` and its occurrence count ``n``.

    Null and empty texts have no words, long texts and words are not truncated, and duplicate rows are counted each
    time. Empty input gives empty output. Only the ``text`` column is read.
    """
    word_pattern = literal(f"{rules.letters}{{{max(rules.min_length, 1)},}}+")
    raw_words = docs.selectExpr(
        f"explode(regexp_extract_all(text, {word_pattern}, 0)) AS run"
    )
    word_counts = (
        raw_words.selectExpr(f"{ascii_lower('run')} AS word")
        .groupBy("word")
        .agg(*exprs("count(*) AS n"))
    )
    return word_counts.filter(f"n >= {rules.min_count}")


def group_spellings(
    vocabulary: DataFrame,
    min_ratio: float = 5,
    reduction: ReductionConfig = ReductionConfig(),
) -> DataFrame:
    """Map each ``word`` to its preferred spelling, returning ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` is the number of neighbors: words that differ by one code point insertion, deletion or substitution.
    The most frequent neighbor, with ties broken by code point order, is the word's ``form`` if its count ``form_n`` is
    at least ``min_ratio`` times the word's count ``n``. ``root`` is found by following ``form`` transitively, and is
    the word itself if it has no form.

    Counts of duplicate words are summed, and rows with a null word or without a positive count are dropped.
    Words may be empty or of any length. Empty input gives empty output, and other columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or two words could point to each other"
        )
    valid_words = vocabulary.filter("word IS NOT NULL AND n > 0")
    word_counts = stored(
        valid_words.groupBy("word").agg(*exprs("sum(bigint(n)) AS n")), "vocabulary"
    )
    symmetric_pairs_expr = unpivot_records(
        [{"own": "one", "near": "other"}, {"own": "other", "near": "one"}]
    )
    meets_min_ratio = f"-best.rarity >= {min_ratio} * CAST(n AS decimal(19))"
    forms = (
        find_single_edit_pairs(word_counts, reduction)
        .selectExpr(symmetric_pairs_expr)
        .selectExpr(
            "own.word", "own.n", "struct(-near.n AS rarity, near.word) AS rival"
        )
        .unionByName(word_counts, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(*exprs("count(rival) AS n_near", "min(rival) AS best"))
        .selectExpr("word", "n", "n_near", f"if({meets_min_ratio}, best, NULL) AS best")
        .selectExpr(
            "word", "best.word AS form", "n", "n_near", "-best.rarity AS form_n"
        )
    )
    forms = stored(forms, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping.

    Each iteration doubles the number of hops followed. Counts increase with every hop, so there are no cycles.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        new_roots = join_aggregated_lookup(
            roots, next_hops, ["root"], ["min(further) AS further"], spread_by="word"
        )
        new_roots = new_roots.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots = stored(new_roots, "roots")
    return roots.drop("moved")
