"""SentencePiece model data that executors use to split text into words and decode token ids."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from censario.llm.batches import Words, split_bytes, lengths_to_offsets

# SentencePiece represents a space with this marker. Pieces and words here use a literal space instead.
SPACE_MARK = "▁"

_PLAIN_PROBE = "  a  " + "".join(map(chr, range(1, 0xD800))) + " "


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model.

    ``pieces`` maps each regular piece to its id and score, and ``spellings`` holds the bytes of every id. ``joins`` is
    an adjacency matrix of the character bigrams found in any piece, and ``numbers`` maps code points to its indices.
    """

    content: bytes
    pieces: dict[str, tuple[int, float]]
    spellings: pa.BinaryArray
    byte_ids: tuple[int, ...]
    unknown_id: int
    is_unigram: bool
    keeps_text: bool
    prefix: str
    numbers: np.ndarray
    joins: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file from the machine that submits the job."""
        model_proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        pieces, token_bytes, byte_ids = {}, [], {}
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                token_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[token_bytes[-1]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                token_bytes.append(processor.decode([token_id]).encode())
            else:
                token_bytes.append(piece.encode())
                if not processor.is_unused(token_id):
                    pieces[piece] = (token_id, processor.get_score(token_id))
        prefix = " " if processor.normalize("a") != "a" else ""
        return cls(
            model_proto,
            pieces,
            pa.array(token_bytes, pa.binary()),
            tuple(token_id for _, token_id in sorted(byte_ids.items())),
            processor.unk_id(),
            _is_unigram(processor),
            processor.normalize(_PLAIN_PROBE)
            == (prefix + _PLAIN_PROBE).replace(" ", SPACE_MARK),
            prefix,
            *_build_char_adjacency(pieces),
        )

    def words(self, texts: list[str]) -> Words:
        """Normalise texts and split between characters that are never adjacent in a piece, so no token spans a split."""
        if self.keeps_text:
            texts = [text and self.prefix + text for text in texts]
        else:
            texts = list(
                map(SentencePieceProcessor(model_proto=self.content).normalize, texts)
            )
        joined = "".join(texts).replace(SPACE_MARK, " ")
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        char_indices = self.numbers.take(
            np.frombuffer(joined.encode("utf-32-le"), "<i4"), mode="clip"
        )
        split_mask = np.ones(len(joined) + 1, bool)
        split_mask[1:-1] = ~self.joins.take(
            char_indices[:-1] * len(self.joins) + char_indices[1:]
        )
        split_mask[offsets] = True
        utf8_bytes = np.frombuffer(joined.encode() + b"\0", np.uint8)
        byte_split_mask = np.zeros(len(utf8_bytes), bool)
        byte_split_mask[utf8_bytes & 0xC0 != 0x80] = split_mask
        encoded = (
            split_bytes(utf8_bytes, np.flatnonzero(byte_split_mask))
            .view(pa.string())
            .dictionary_encode()
        )
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.diff(np.searchsorted(np.flatnonzero(split_mask), offsets)),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become the replacement character."""
        flat_ids = token_ids.flatten()
        token_bytes = self.spellings.take(
            flat_ids.fill_null(self.unknown_id) if flat_ids.null_count else flat_ids
        )
        token_offsets = np.frombuffer(
            token_bytes.buffers()[1], np.int32, len(token_bytes) + 1
        )
        text_offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        texts = split_bytes(token_bytes.buffers()[2] or b"", text_offsets).to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(self.prefix) for text in texts],
            pa.string(),
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _build_char_adjacency(pieces: dict) -> tuple[np.ndarray, np.ndarray]:
    bigrams = np.array(
        [bigram for piece in pieces for bigram in pairwise(map(ord, piece))], np.int64
    ).reshape(-1, 2)
    code_points = np.unique(bigrams)
    # Characters in no bigram map to index 0. The last slot is also 0, to cover clipped out-of-range lookups.
    char_to_index = np.zeros(bigrams.max(initial=0) + 2, np.int32)
    char_to_index[code_points] = np.arange(1, len(code_points) + 1)
    adjacency = np.zeros((len(code_points) + 1,) * 2, bool)
    adjacency[char_to_index[bigrams[:, 0]], char_to_index[bigrams[:, 1]]] = True
    return char_to_index, adjacency
