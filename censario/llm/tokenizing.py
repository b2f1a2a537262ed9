"""Encode texts as token ids inside Spark tasks, using a Hugging Face ``tokenizers`` file."""

import os
import re
import string
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from censario.llm.batches import WordLookup, Words, take_with_fallback

# Memory budget per Python worker for caching the token ids of words.
CACHE_BYTES = 80 * 1024 * 1024

_IDS = pa.list_(pa.int32())
_TEXTS_PER_CALL = 256
# Letters in the Latin Unicode blocks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_SPACING_PROBE = " A b,\tc.\n\nD's  1 2\r\ne\x0bf\x0c(g) é "


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class TextEncoder:
    """A tokenizer that adds no special tokens. Broadcast it so each Python worker reuses one instance across tasks.

    If the tokenizer discards whitespace, a word's token ids do not depend on its position. Each distinct word is then
    tokenized once and cached until the cache is full; frequent words tend to be seen first.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = None
        self._plain = None
        self._known = WordLookup()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without truncation."""
        if self._tokenizer is None:
            self._load()
        if self._plain is None:
            return self._tokenize(texts)
        words = Words.between_spaces(texts)
        cache_indices = self._known.places(words.vocabulary)
        new_words = words.vocabulary.filter(cache_indices < 0)
        new_ids = self._plain.tokenize(new_words)
        ids = take_with_fallback(cache_indices, self._known.ids, new_ids)
        if self._known.nbytes < CACHE_BYTES:
            self._known.add(new_words, new_ids)
        return words.spelt(ids)

    def _load(self) -> None:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._tokenize(pa.array(texts))
            for texts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        if full_text_ids.flatten().equals(per_word_ids.flatten()):
            self._plain = _FastPathWordEncoder(self._tokenizer)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)


class _FastPathWordEncoder:
    """Encodes Latin-script words, with optional trailing punctuation, by calling the tokenizer's model directly.

    Normalization and pre-tokenization take two thirds of the library's time. For these words both steps work letter
    by letter, so each letter's normalized form is precomputed. Letters that get dropped or split the word are
    excluded from the fast path.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        probe_splits = {letter: self._split(f"a{letter}a") for letter in _LETTERS}
        self._spellings = {
            ord(letter): parts[0][1:-1]
            for letter, parts in probe_splits.items()
            if re.fullmatch(r"a\S+a", " ".join(parts))
        }
        letters = "".join(map(chr, self._spellings))
        punctuation = [
            char
            for char in string.punctuation
            if self._split(f"a{char}") == ["a", *self._split(char)]
        ]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        pattern = f"([{letters}]*+)([{re.escape(''.join(punctuation))}]*+)"
        is_safe = (
            letters
            and punctuation
            and not any(re.fullmatch(pattern, token) for token in added_tokens)
        )
        self._shape = re.compile(pattern if is_safe else "(?!)")
        self._closing = lru_cache(maxsize=1024)(self._in_full)

    def tokenize(self, words: pa.StringArray) -> pa.ListArray:
        """Return each word's token ids, falling back to the full tokenizer when the fast path does not apply."""
        model_tokenize = self._tokenizer.model.tokenize
        match_word = self._shape.fullmatch
        translation_table = self._spellings
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            if match := match_word(word):
                ids += [
                    token.id
                    for token in model_tokenize(match[1].translate(translation_table))
                ]
                ids += self._closing(match[2])
            else:
                ids += self._in_full(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _in_full(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
