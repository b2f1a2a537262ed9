"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text that a task processes at a time. Larger documents are not split.
SLICE_BYTES = 4 * 1024 * 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of about ``SLICE_BYTES``, measured on ``column``, which holds texts or their byte sizes."""
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        slice_starts = np.flatnonzero(
            np.diff(
                lengths_to_offsets(sizes.to_numpy())[:-1] // SLICE_BYTES, prepend=-1
            )
        )
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def columns_except(batch: pa.RecordBatch, name: str) -> dict[str, pa.Array]:
    """Return all columns except ``name`` as a dict that a task can extend with its output columns."""
    return {column: batch[column] for column in batch.schema.names if column != name}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_bytes(
    content: np.ndarray | bytes | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Split ``content`` at the given byte ``offsets`` without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


def encode_varints(numbers: np.ndarray) -> pa.BinaryArray:
    """Encode integers from 0 to 2**31 - 1 as varints: 7 bits per byte, low bits first, high bit for continuation."""
    shifted = numbers.astype(np.int32)[:, None] >> np.arange(0, 32, 7, dtype=np.int32)
    mask = shifted > 0
    mask[:, 0] = True
    shifted = shifted[mask]
    return split_bytes(
        np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8),
        lengths_to_offsets(mask.sum(axis=1)),
    )


def decode_varints(rows: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows of concatenated :func:`encode_varints` output into a flat integer array and a count per row."""
    content = np.frombuffer(b"".join(rows.to_pylist()), np.uint8)
    ends = np.flatnonzero(content < 0x80)
    numbers = content[ends].astype(np.int32)
    lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        numbers[pending] = (
            numbers[pending] << 7 | content[ends[pending] - offset_from_end] & 0x7F
        )
    return numbers, np.diff(
        np.searchsorted(ends, lengths_to_offsets(pc.binary_length(rows).to_numpy()))
    )


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            words.view(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: ordered ``codes`` into ``vocabulary``, and ``counts`` per text."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().dictionary_encode()
        counts = np.diff(lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()])
        return cls(encoded.dictionary, encoded.indices.to_numpy()[non_empty], counts)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words left in the text at each position, including the current word."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.codes)
        )

    def window_hashes(self, vocab_hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window starting at each word, truncated at the end of its text."""
        values = vocab_hashes[self.codes]
        remaining = self.remaining()
        hashes = np.zeros(len(values), np.uint64)
        for offset in range(width):
            hashes += np.roll(values, -offset) * (remaining > offset)
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        return hashes

    def spelt(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the token IDs of each text, given the token IDs of each vocabulary word."""
        return concat_lists(ids.take(self.codes), self.counts)

    def written(self, vocab_bytes: pa.BinaryArray) -> pa.BinaryArray:
        """Return the encoded bytes of each text, given the encoded bytes of each vocabulary word."""
        word_bytes = vocab_bytes.take(self.codes)
        offsets = np.frombuffer(word_bytes.buffers()[1], np.int32, len(word_bytes) + 1)
        return split_bytes(
            word_bytes.buffers()[2] or b"", offsets[lengths_to_offsets(self.counts)]
        )

    def occurrences(self, vocab_mask: np.ndarray, values: pa.Array) -> pa.ListArray:
        """Map each text's occurrences of the words selected by ``vocab_mask`` to ``values`` (one per selected word)."""
        positions = np.flatnonzero(vocab_mask[self.codes])
        offsets = np.searchsorted(positions, lengths_to_offsets(self.counts)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, values.take(lengths_to_offsets(vocab_mask)[self.codes[positions]])
        )


class WordLookup:
    """Lookup from distinct words to their token ``ids``. Hash matches are verified by string comparison."""

    def __init__(self) -> None:
        self.ids = pa.array([], pa.list_(pa.int32()))
        self._words = pa.array([], pa.string())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return (
            self.ids.nbytes
            + self._words.nbytes
            + self._hashes.nbytes
            + self._places.nbytes
        )

    def add(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        hashes, order, positions = self._search(words)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._places = np.insert(self._places, positions, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words])
        self.ids = pa.concat_arrays([self.ids, ids.cast(self.ids.type)])

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's row index in ``ids``, or -1 if it is not found."""
        indices = np.full(len(words), -1)
        if len(self._words):
            _, order, positions = self._search(words)
            indices[order] = self._places.take(positions, mode="clip")
            # Resolve hash collisions between stored words with a slower exact lookup.
            collisions = self._hashes.take(positions, mode="clip") == self._hashes.take(
                positions + 1, mode="wrap"
            )
            if len(collisions := order[collisions]):
                indices[collisions] = pc.index_in(
                    words.take(collisions), value_set=self._words
                ).fill_null(0)
            indices[~np.asarray(pc.equal(self._words.take(indices), words), bool)] = -1
        return indices

    def _search(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hash_words(words)
        order = np.argsort(hashes)
        return hashes[order], order, np.searchsorted(self._hashes, hashes[order])


def take_with_fallback(
    places: np.ndarray, primary: pa.ListArray, others: pa.ListArray
) -> pa.ListArray:
    """Take rows of ``primary`` at the indices in ``places``, using the next row of ``others`` for each -1."""
    combined = pa.concat_arrays(
        [primary.take(places[places >= 0]), others.cast(primary.type)]
    )
    return combined.take(
        np.where(
            places >= 0,
            np.cumsum(places >= 0),
            len(combined) - len(others) + np.cumsum(places < 0),
        )
        - 1
    )
