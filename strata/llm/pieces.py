"""Byte-level BPE vocabularies: the pre-token pattern and caches of encoded pieces.

A *piece* is one match of the split pattern; BPE never merges across pieces, so
each distinct piece is encoded once per Python worker and then looked up.
Packed ids are little-endian unsigned integers, ready to be joined and hashed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import regex

# Pre-token pattern of the byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
split_pieces = regex.compile(SPLIT_PATTERN).findall

CACHE_PIECES = 500_000


class PieceCache(dict):
    """Packed ids by piece. A full cache takes no more pieces: frequent ones came first."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = CACHE_PIECES):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, piece: str) -> bytes:
        packed = self.encode(piece)
        if len(self) < self.limit:
            self[piece] = packed
        return packed

    def join(self, pieces) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


def pack(ids, dtype: str = "<u4") -> bytes:
    return np.asarray(ids, dtype=dtype).tobytes()


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
