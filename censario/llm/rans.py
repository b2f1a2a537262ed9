"""Static range asymmetric numeral system (rANS) coding with interleaved lanes.

Adjacent tokens are assigned to different lanes that share one stream of 32-bit words, so each step is vectorized
across lanes (Giesen, 2014, "Interleaved entropy coders"). A block stores its lane states at several checkpoints.
Decoding starts from all checkpoints in parallel, and each segment's final state must match the next checkpoint.
"""

import struct
import zlib
from dataclasses import dataclass

import numpy as np

MAX_LANES = 1024
TOKENS_PER_CHECKPOINT = 1 << 19

# Lower bound of a normalized state; the upper bound is 2 ** 63.
_LOWEST_STATE = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)
# Each lane adds eight bytes per checkpoint, so small blocks use fewer lanes.
_TOKENS_PER_LANE = 512
# Token count, lane count, checkpoint count, steps between checkpoints, and the CRC-32 of the tokens.
_BLOCK_HEADER_FORMAT = "<QIIII"


class CorruptDataError(ValueError):
    """Raised when stored data fails checksum or checkpoint validation."""


@dataclass(frozen=True)
class FrequencyTable:
    """The token ``ids`` in use, in ascending order, and their ``frequencies``, which sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize token counts, giving every observed id a frequency of at least 1."""
        ids = np.flatnonzero(counts)
        total = 1 << max(len(ids).bit_length() + 5, 12)
        frequencies = 1 + counts[ids] * (total - len(ids)) // counts.sum()
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(ids.astype("<u4"), frequencies.astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(*np.frombuffer(data, "<u4").reshape(2, -1))

    def to_bytes(self) -> bytes:
        return self.ids.tobytes() + self.frequencies.tobytes()

    def encode(self, tokens: np.ndarray) -> bytes:
        """Encode a non-empty token array as a block that needs only this table to decode."""
        scale_bits, freqs, cum_freqs = self._ranges()
        n_lanes = min(max(len(tokens) // _TOKENS_PER_LANE, 1), MAX_LANES)
        n_segments = -(-len(tokens) // TOKENS_PER_CHECKPOINT)
        n_steps = -(-len(tokens) // (n_segments * n_lanes))
        id_to_symbol = np.zeros(self.ids[-1] + 1, np.int32)
        id_to_symbol[self.ids] = np.arange(len(self.ids))
        symbols = np.full(n_segments * n_steps * n_lanes, freqs.argmax(), np.int32)
        symbols[: len(tokens)] = id_to_symbol[tokens]

        state = np.full(n_lanes, _LOWEST_STATE)
        checkpoints = []
        streams = []
        for segment in symbols.reshape(n_segments, n_steps, n_lanes)[::-1]:
            words = []
            for step_symbols in segment[::-1]:
                step_freqs = freqs.take(step_symbols)
                renorm_lanes = (
                    state >= step_freqs << (np.uint64(63) - scale_bits)
                ).nonzero()[0]
                words.append(state[renorm_lanes])
                state[renorm_lanes] = words[-1] >> _WORD_BITS
                quotients = state // step_freqs
                state += (
                    (quotients << scale_bits)
                    - quotients * step_freqs
                    + cum_freqs.take(step_symbols)
                )
            checkpoints.insert(0, state.astype("<u8"))
            streams.insert(0, np.concatenate(words[::-1]).astype("<u4"))
        header = struct.pack(
            _BLOCK_HEADER_FORMAT,
            len(tokens),
            n_lanes,
            n_segments,
            n_steps,
            zlib.crc32(tokens.astype("<u4")),
        )
        stream_ends = np.cumsum([len(stream) for stream in streams]).astype("<i8")
        return b"".join([header, stream_ends, *checkpoints, *streams])

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block into unsigned 32-bit token ids."""
        scale_bits, freqs, cum_freqs = self._ranges()
        n_tokens, n_lanes, n_segments, n_steps, checksum = struct.unpack_from(
            _BLOCK_HEADER_FORMAT, block
        )
        header_size = struct.calcsize(_BLOCK_HEADER_FORMAT)
        stream_ends = np.frombuffer(block, "<i8", n_segments, header_size)
        checkpoints = np.frombuffer(
            block, "<u8", n_segments * n_lanes, header_size + stream_ends.nbytes
        )
        words = np.append(
            np.frombuffer(
                block,
                "<u4",
                offset=header_size + stream_ends.nbytes + checkpoints.nbytes,
            ),
            np.uint32(0),
        )
        slot_to_symbol = np.repeat(
            np.arange(len(self.ids), dtype=np.min_scalar_type(len(self.ids))),
            self.frequencies,
        )

        state = checkpoints.copy()
        cursors = np.concatenate([[0], stream_ends[:-1]])
        tokens = np.empty((n_segments, n_steps, n_lanes), "<u4")
        for step in range(n_steps):
            slots = state & np.uint64(len(slot_to_symbol) - 1)
            symbols = slot_to_symbol.take(slots.view(np.int64)).astype(np.intp)
            tokens[:, step] = self.ids.take(symbols).reshape(n_segments, n_lanes)
            state = (
                freqs.take(symbols) * (state >> scale_bits)
                + slots
                - cum_freqs.take(symbols)
            )
            renorm_lanes = (state < _LOWEST_STATE).nonzero()[0]
            read_counts = np.bincount(renorm_lanes // n_lanes, minlength=n_segments)
            cursors += read_counts
            word_indices = np.arange(len(renorm_lanes)) + np.repeat(
                cursors - np.cumsum(read_counts), read_counts
            )
            state[renorm_lanes] = state[renorm_lanes] << _WORD_BITS | words.take(
                word_indices, mode="clip"
            )
        tokens = tokens.reshape(-1)[:n_tokens]
        checkpoints_match = np.array_equal(
            state, np.append(checkpoints[n_lanes:], np.full(n_lanes, _LOWEST_STATE))
        )
        if not checkpoints_match or zlib.crc32(tokens) != checksum:
            raise CorruptDataError(
                "a block does not decode to its checkpoints and checksum"
            )
        return tokens

    def _ranges(self) -> tuple[np.uint64, np.ndarray, np.ndarray]:
        """Return the bit width of a slot, and each symbol's frequency and cumulative frequency (its first slot)."""
        freqs = self.frequencies.astype(np.uint64)
        return (
            np.uint64(int(freqs.sum()).bit_length() - 1),
            freqs,
            np.cumsum(freqs) - freqs,
        )
