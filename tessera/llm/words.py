"""Whole texts as arrays of word hashes, computed with numpy over the UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  A-Z are lower-cased first; no other letter changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Texts are hashed together in pieces of about this many bytes, which bounds the memory.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


@cache
def _powers(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length - 1) modulo 2**64."""
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACES[np.frombuffer(data, np.uint8)]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    length = max(PIECE_BYTES, 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
        * _powers(_BASE, length)[: len(data)],
        out=sums[1:],
    )
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, length)[starts])


def text_bytes(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text with A-Z lower-cased; null stays null."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return [None if t is None else t.lower() for t in texts.cast(pa.large_binary()).to_pylist()]


def pieces(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``PIECE_BYTES``; null counts as empty."""
    piece: list[bytes] = []
    size = 0
    for text in texts:
        piece.append(text or b"")
        size += len(piece[-1])
        if size >= PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def hashed_texts(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per piece, the word count of each of its texts and the hashes of all their words."""
    for piece in pieces(texts):
        data = b"\n".join(piece)
        starts, ends = word_spans(data)
        begins = np.cumsum([0] + [len(t) + 1 for t in piece])
        counts = np.diff(np.searchsorted(starts, begins))
        yield counts, _span_hashes(data, starts, ends)
