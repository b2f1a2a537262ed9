"""Per-text statistics and the quality model features derived from them."""

import string
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from censario.llm.batches import Words, lengths_to_offsets

REPEAT_NGRAM_SIZE = 5
SHORT_WORD_CHARS = 3

COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_short_words",
    "n_letterless_words",
    "n_distinct_words",
    "top_word_count",
)
# Each feature is (numerator, denominator, monotonic constraint). A constraint of -1 means a higher value can never
# raise the quality score, 1 means it can never lower it, and 0 leaves the feature unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_letterless_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("top_word_count", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_marks", "word_chars", 0),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_words", None, 0),
)

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_marks": ".,;:!?",
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts in ``COUNT_NAMES`` for each text, processing each distinct word only once."""
    words = Words.between_spaces(texts)
    row_indices = words.rows()
    word_chars = pc.utf8_length(words.vocabulary).to_numpy()
    per_word = {
        "word_chars": word_chars,
        "n_short_words": word_chars <= SHORT_WORD_CHARS,
        "n_letterless_words": ~np.asarray(
            pc.match_substring_regex(words.vocabulary, r"\pL"), bool
        ),
        **_count_character_classes(words.vocabulary),
    }
    counts = {
        name: np.bincount(row_indices, values[words.codes], len(texts))
        for name, values in per_word.items()
    }
    counts["n_words"] = words.counts
    counts["n_distinct_words"], counts["top_word_count"] = _distinct_and_mode_counts(
        row_indices, words.codes, len(texts)
    )
    counts["n_repeat_words"] = np.bincount(
        row_indices[_repeated_ngram_mask(words, row_indices)], minlength=len(texts)
    )
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(texts)
    return {name: counts[name].astype(np.int64) for name in COUNT_NAMES}


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    return np.column_stack(
        [
            counts[numerator]
            / (np.maximum(counts[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _count_character_classes(vocabulary: pa.StringArray) -> dict[str, np.ndarray]:
    offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy())
    word_bytes = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8, offsets[-1])
    byte_masks = {
        name: np.isin(np.arange(256), list(chars.encode()))
        for name, chars in _CHARACTER_CLASSES.items()
    }
    return {
        name: np.diff(lengths_to_offsets(mask[word_bytes])[offsets])
        for name, mask in byte_masks.items()
    }


def _distinct_and_mode_counts(
    row_indices: np.ndarray, codes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the count of the most frequent code for each text."""
    pairs, pair_counts = np.unique(row_indices << 32 | codes, return_counts=True)
    mode_counts = np.zeros(size, np.int64)
    np.maximum.at(mode_counts, pairs >> 32, pair_counts)
    return np.bincount(pairs >> 32, minlength=size), mode_counts


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[codes]
        > 0
    )
    row_indices = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank]
    line_counts = np.bincount(row_indices, minlength=len(texts))
    return (
        line_counts,
        line_counts
        - _distinct_and_mode_counts(row_indices, codes[non_blank], len(texts))[0],
    )


def _repeated_ngram_mask(words: Words, row_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Candidates are found by hash, then compared exactly."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_NGRAM_SIZE)
    hashes = words.window_hashes(
        np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64), REPEAT_NGRAM_SIZE
    )
    starts = starts[
        pd.Index(hashes[starts] + row_indices[starts].astype(np.uint64)).duplicated(
            keep=False
        )
    ]
    ngrams = pd.DataFrame(
        {"row": row_indices[starts]}
        | {offset: words.codes[starts + offset] for offset in range(REPEAT_NGRAM_SIZE)}
    )
    starts = starts[ngrams.duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(row_indices), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[starts + offset] = True
    return is_repeated
