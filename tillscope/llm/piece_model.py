"""SentencePiece BPE vocabulary, stored as lookup tables for vectorised encoding and decoding."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
NO_MERGE = np.int32(np.iinfo(np.int32).max)
# Sentinel for control ids in decoded bytes. It never appears in valid UTF-8, so it also terminates any byte sequence.
CONTROL_BYTE = b"\xff"
# Test string that is altered by each of the library's normalisation rules, and by trimming or collapsing spaces.
NORMALISATION_PROBE = " Aﬁ  ｂ\te\u0301 "
CODE_POINTS = 0x110000


class PairTable:
    """Immutable open-addressing hash table from symbol pairs to integers. Absent pairs map to `default`."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self._bits = (8 * len(entries) + 1).bit_length()
        left_ids, right_ids = np.array(list(entries), np.int32).reshape(-1, 2).T
        keys, home_slots = self._address(left_ids, right_ids)
        order = np.argsort(home_slots, kind="stable")
        indices = np.arange(len(keys))
        slots = indices + np.maximum.accumulate(home_slots[order] - indices)
        self._keys = np.zeros((1 << self._bits) + len(keys), np.uint64)
        self._values = np.full(len(self._keys), default, np.int32)
        self._keys[slots] = keys[order]
        self._values[slots] = np.array(list(entries.values()), np.int32)[order]

    def _address(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (((left_ids.astype(np.int64) + 1) << 32) | right_ids).view(np.uint64)
        return keys, ((keys * np.uint64(0x9E3779B97F4A7C15)) >> (64 - self._bits)).view(
            np.int64
        )

    def get(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the value of each pair using linear probing."""
        keys, slots = self._address(left_ids, right_ids)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != 0)]
        return self._values[slots]


class PieceModel:
    """Encoding and decoding tables built from a model file. The `sentencepiece` library is used only to load it.

    The model must use BPE with byte fallback, prepend a space to each text and apply no other normalisation, like the
    tokenizers of most open language models. Any other model raises `ValueError`.

    Attributes:
        symbols: The piece id of each code point, or `unknown_id` if it is not in the vocabulary.
        merge_table: Maps two pieces to the id of their concatenation, or to `unknown_id` if they do not merge.
        neighbours: Maps two characters to 1 if they are adjacent in any piece, and to 0 otherwise.
        ranks: The dense rank of each id by descending score. Equal scores share a rank.
        surfaces: The bytes that each id decodes to.
        has_space: Whether a piece begins with the space mark.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        vocab = processor.id_to_piece(list(range(processor.vocab_size())))
        piece_ids = {
            piece: piece_id
            for piece_id, piece in enumerate(vocab)
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        self.unknown_id = processor.unk_id()
        self.end_id = processor.eos_id()
        self.space_id = piece_ids.get(SPACE_MARK)
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if reason := self._unsupported(processor, piece_ids):
            raise ValueError(f"Cannot use {path}: {reason}")

        self.symbols = np.full(CODE_POINTS, self.unknown_id, np.int32)
        for character in filter(lambda piece: len(piece) == 1, piece_ids):
            self.symbols[ord(character)] = piece_ids[character]
        merges = {
            (piece_ids[piece[:split]], piece_ids[piece[split:]]): piece_id
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self.merge_table = PairTable(merges, self.unknown_id)
        adjacent = {
            (piece_ids[left], piece_ids[right]): 1
            for piece in piece_ids
            for left, right in pairwise(piece)
        }
        self.neighbours = PairTable(adjacent, 0)
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(vocab))]
        )
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.ranks[self.unknown_id] = NO_MERGE

        surfaces = [CONTROL_BYTE] * len(vocab)
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        for piece, piece_id in piece_ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte]).replace(CONTROL_BYTE, "\ufffd".encode())
        self.surfaces = pa.array(surfaces, pa.binary())
        self.has_space = np.array([piece.startswith(SPACE_MARK) for piece in vocab])

    def _unsupported(
        self, processor: SentencePieceProcessor, piece_ids: dict[str, int]
    ) -> str | None:
        scores = [processor.get_score(piece_id) for piece_id in piece_ids.values()]
        if self.unknown_id in self.byte_ids:
            return "it has no byte fallback"
        if processor.normalize(
            NORMALISATION_PROBE
        ) != f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARK):
            return "it normalises text"
        # BPE scores are integers that decrease from 0 in merge order. User-defined symbols also all score 0.
        has_bpe_scores = all(map(float.is_integer, scores)) and scores.count(0) <= 1
        if not has_bpe_scores or any(map(processor.is_unused, piece_ids.values())):
            return "it is not plain BPE"
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in piece_ids) or set(
            "".join(piece_ids)
        ) - set(piece_ids):
            return "its pieces reach across words or hold characters that are no pieces"
        return None
