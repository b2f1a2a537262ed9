import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from censario.llm import near_words
from censario.llm.near_words import ReductionConfig, find_single_edit_pairs
from censario.llm.queries import spelling_variants
from censario.llm.spelling import WordRules, count_words, group_spellings
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows


def split_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    edit_pos = next(
        (i for i, letter in enumerate(shorter) if letter != longer[i]), len(shorter)
    )
    return shorter[edit_pos + (len(shorter) == len(longer)) :] == longer[edit_pos + 1 :]


def near_by_comparing(words):
    return {
        word: [
            other for other in words if other != word and is_one_edit_apart(word, other)
        ]
        for word in words
    }


def near_by_trying_every_edit(words):
    letters = {"", *"".join(words)}

    def generate_edits(word):
        return {
            word[:i] + letter + word[i + n_deleted :]
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
            for letter in letters
        }

    return {
        word: [
            other for other in generate_edits(word) if other != word and other in words
        ]
        for word in words
    }


def reference_groups(counts, find_neighbors=near_by_trying_every_edit):
    neighbors = find_neighbors(counts)
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def vocabulary(spark, rows):
    return with_conflicting_columns(make_df(spark, "word string, n bigint", rows))


def test_sample_groups_match_brute_force_reference(spark, data_root):
    sample_dir = f"{data_root}/sf0.001"
    counts = count_frequent_words(
        word
        for (text,) in sample(sample_dir, "documents", "text")
        for word in split_words(text)
    )
    assert_rows(spelling_variants(spark, sample_dir), reference_groups(counts))


def test_resolves_preferred_forms_roots_and_ties(spark):
    chain_rows = [
        ("separate", 1250),
        ("seperate", 250),
        ("seperat", 50),
        ("sperat", 10),
        ("sperit", 2),
    ]
    tie_rows = [("colour", 50), ("colóur", 50), ("colur", 10), ("colours", 11)]
    edge_case_rows = [
        ("alone", 1),
        ("alone", 2),
        (None, 9),
        ("alones", None),
        ("clone", 0),
    ]
    assert collect_sorted_rows(
        group_spellings(vocabulary(spark, chain_rows + tie_rows + edge_case_rows))
    ) == [
        ("alone", None, "alone", 3, 0, None),
        ("colour", None, "colour", 50, 3, None),
        ("colours", None, "colours", 11, 1, None),
        ("colur", "colour", "colour", 10, 2, 50),
        ("colóur", None, "colóur", 50, 2, None),
        ("separate", None, "separate", 1250, 1, None),
        ("seperat", "seperate", "separate", 50, 2, 250),
        ("seperate", "separate", "separate", 250, 2, 1250),
        ("sperat", "seperat", "separate", 10, 2, 50),
        ("sperit", "sperat", "separate", 2, 1, 10),
    ]


@pytest.mark.parametrize(
    "reduction",
    [ReductionConfig(), ReductionConfig(symbols=1, max_class=3, words_per_block=5)],
)
def test_finds_all_pairs_in_dense_vocabulary_with_long_words(
    spark, many_tasks, reduction
):
    rng = random.Random(1)
    words = {"".join(rng.choices("aeé😀 q", k=rng.randint(0, 5))) for _ in range(900)}
    words |= {
        "x" * 20_000,
        "x" * 19_999,
        "x" * 9_999 + "y" + "x" * 10_000,
        "y" + "x" * 19_998 + "y",
    }
    counts = {word: rng.choice([1, 1, 5, 25, 125, 600]) for word in sorted(words)}
    groups_df = group_spellings(vocabulary(spark, counts.items()), reduction=reduction)
    assert_rows(groups_df, reference_groups(counts, near_by_comparing))


def test_avoids_all_pairs_comparison_for_words_with_same_reduced_form(
    spark, monkeypatch
):
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    symbols = near_words._ReducedWords(
        pa.array([alphabet]), ReductionConfig.symbols
    ).symbols
    colliding_letters = [
        letter for letter, symbol in zip(alphabet, symbols, strict=False) if symbol == 1
    ][:4]
    words = ["".join(letters) for letters in product(colliding_letters, repeat=6)]
    comparison_counts = []
    original_verify = near_words._verified

    def verify_spy(matches, blocks):
        block_sizes = [
            blocks.selectExpr(f"block AS {side}", f"size(entries) AS n_{side}")
            for side in ("source", "target")
        ]
        block_pairs_df = matches.join(block_sizes[0], "source").join(
            block_sizes[1], "target"
        )
        comparison_counts.append(
            block_pairs_df.selectExpr("sum(n_source * n_target)").first()[0] or 0
        )
        return original_verify(matches, blocks)

    monkeypatch.setattr(near_words, "_verified", verify_spy)
    assert (
        find_single_edit_pairs(make_df(spark, "word string", zip(words))).count()
        == len(words) * 6 * 3 // 2
    )
    assert sum(comparison_counts) < 100 * len(words)


def test_counts_words_in_edge_case_documents(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "ÉCOLES Écoles écoles co-op 12abcdef34 a×b÷cde"),
    ]
    expected = Counter(
        word for _, text in rows for word in split_words(text) if len(word) >= 6
    )
    assert_rows(
        count_words(documents(spark, rows), WordRules(min_count=1)),
        list(expected.items()),
    )
    assert expected["Écoles"] == 2


def test_empty_input_has_no_groups_and_invalid_min_ratio_raises(spark):
    assert group_spellings(count_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(vocabulary(spark, []), min_ratio=1)
