"""A common tokenizer interface for encoding bytes as token ids and looking up each id's bytes."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import replace

import numpy as np
import pyarrow as pa
import sentencepiece

from gearwatch.kernels.arrays import to_list_array
from gearwatch.llm.pre_tokens import find_pre_token_boundaries
from gearwatch.llm.texts import cut, get_bytes_and_offsets
from gearwatch.llm.vocabulary import Vocabulary

_SPACE_MARKER = "▁"


class Encoder(ABC):
    """Tokenizer for texts with a leading space. Special token strings are treated as plain text.

    ``tokens`` maps each token id to its bytes.
    """

    tokens: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Texts are split at boundaries no token can cross, and each distinct part is encoded once.
        """
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = np.flatnonzero(self._cuts(data, offsets))
        parts = cut(data, boundaries).dictionary_encode()
        ids = self._encode_parts(parts.dictionary).take(parts.indices)
        return to_list_array(
            ids.values,
            np.diff(ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]),
        )

    @abstractmethod
    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boundary mask with one entry before each byte and one after the last."""

    @abstractmethod
    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Return the token ids of each part."""


def load_encoder(path: str) -> Encoder:
    """Load a ``.json`` file as a ``tokenizers`` byte-level BPE, and any other as SentencePiece."""
    return (
        _ByteLevelEncoder(path)
        if path.endswith(".json")
        else _SentencePieceEncoder(path)
    )


class _ByteLevelEncoder(Encoder):
    def __init__(self, path: str):
        self._vocabulary = replace(Vocabulary.load(path), specials={})
        self.tokens = self._vocabulary.tokens

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return find_pre_token_boundaries(data, offsets, ())

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        return self._vocabulary.merged(parts)


class _SentencePieceEncoder(Encoder):
    """SentencePiece encoder. Strips each part's leading space because the model prepends one."""

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        decoded_pieces = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace(_SPACE_MARKER, " ")
            )
            for i, piece in enumerate(pieces)
        ]
        self.tokens = pa.array(decoded_pieces, pa.large_binary())
        self._spans_words = any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", p) for p in pieces
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if not self._spans_words:
            # Keep a text's trailing space with its last word, since the model drops empty input.
            is_space = data == ord(" ")
            is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1] & ~is_boundary[2:]
        return is_boundary

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        words = [part[1:].decode() for part in parts.to_pylist()]
        return pa.array(self._model.encode(words, num_threads=1), pa.list_(pa.int32()))
