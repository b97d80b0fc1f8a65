"""The n-grams of one range of contexts as a trie in one file, which tasks map into memory.

A position of a text is its token, the token before it, which is its context, and the one
before that.  The trie has three levels of n-grams, each one Elias-Fano sequence of the number
of a context, followed by 32 bits of the next token: successors of one token, pairs of tokens
that are a context themselves, and successors of pairs.  As the sequence is sorted, the
successors of a context are one run in it, and finding one is one search.

Probabilities are smoothed by absolute discounting: every seen successor gives up ``DISCOUNT``
of a count, and the sum is shared out by the shorter context's probabilities.  They and the
weights of that sum are quantised to a byte each, always downwards, so the probabilities after
a context never exceed 1.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tessera.llm.elias_fano import EliasFano
from tessera.llm.staging import file_system

DISCOUNT = 0.5
_TOKEN_BITS = np.uint64(32)


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A byte for each value, and the 256 values that bytes stand for, rounding down."""
    low, high = (values.min(), values.max()) if len(values) else (0.0, 0.0)
    book = np.linspace(low, high, 256)
    return (np.searchsorted(book, values, side="right") - 1).clip(0, 255).astype(np.uint8), book


def _keys(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    return context.astype(np.uint64) << _TOKEN_BITS | token.astype(np.uint64)


@dataclass
class Level:
    """Sorted keys with a quantised value each."""

    keys: EliasFano
    codes: np.ndarray
    book: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> Level:
        return cls(EliasFano.build(keys), *quantise(values))

    def values(self) -> np.ndarray:
        return self.book[self.codes]

    def find(self, keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's number, -1 where absent or not ``known``, and the values of those found."""
        at = np.full(len(keys), -1)
        where = np.flatnonzero(known)
        at[where] = self.keys.find(keys[where])
        return at, self.book[self.codes[at[at >= 0]]]


class Trie:
    """Scores of positions whose contexts lie in one range."""

    def __init__(self, levels: list[Level]) -> None:
        self.levels = levels

    @classmethod
    def build(
        cls,
        context: np.ndarray,
        earlier: np.ndarray,
        token: np.ndarray,
        frequency: np.ndarray,
        counts: np.ndarray,
    ) -> Trie:
        """A trie of counted positions; ``frequency`` is log10 of each token's own probability."""
        contexts, context = np.unique(context, return_inverse=True)
        total = np.bincount(context, counts, len(contexts))
        nexts, first, nth = np.unique(_keys(context, token), return_index=True, return_inverse=True)
        owner = context[first]
        gap = DISCOUNT * np.bincount(owner, minlength=len(contexts)) / total
        share = (np.bincount(nth, counts, len(nexts)) - DISCOUNT) / total[owner]
        follows = Level.build(nexts, np.log10(share + gap[owner] * 10 ** frequency[first]))

        pairs, pair = np.unique(_keys(context, earlier), return_inverse=True)
        grams, first, same = np.unique(_keys(pair, token), return_index=True, return_inverse=True)
        counts = np.bincount(same, counts, len(grams))
        owner = pair[first]
        total = np.bincount(owner, counts, len(pairs))
        pair_gap = DISCOUNT * np.bincount(owner, minlength=len(pairs)) / total
        share = (counts - DISCOUNT) / total[owner]
        shorter = 10 ** follows.values()[nth[first]]
        return cls(
            [
                Level.build(contexts, np.log10(gap)),
                follows,
                Level.build(pairs, np.log10(pair_gap)),
                Level.build(grams, np.log10(share + pair_gap[owner] * shorter)),
            ]
        )

    def scores(
        self, context: np.ndarray, earlier: np.ndarray, token: np.ndarray, frequency: np.ndarray
    ) -> np.ndarray:
        """log10 probability of each token after the two before it."""
        contexts, follows, pairs, grams = self.levels
        score = frequency.copy()
        at, gaps = contexts.find(context, np.ones(len(context), bool))
        score[at >= 0] += gaps
        found, values = follows.find(_keys(at, token), at >= 0)
        score[found >= 0] = values
        pair, gaps = pairs.find(_keys(at, earlier), at >= 0)
        score[pair >= 0] += gaps
        # A token that never follows the context does not follow any pair that ends in it.
        found, values = grams.find(_keys(pair, token), (pair >= 0) & (found >= 0))
        score[found >= 0] = values
        return score

    def save(self, path: str) -> None:
        """Writes the trie under a passing name first, so that a repeated task may replace it."""
        arrays = []
        for level in self.levels:
            keys = level.keys
            shape = np.array([keys.size, keys.low_bits])
            arrays += [shape, keys.low, keys.high, keys.zeros, level.codes, level.book]
        columns = [pa.array([array.tobytes()], pa.large_binary()) for array in arrays]
        batch = pa.RecordBatch.from_arrays(columns, names=[str(n) for n in range(len(columns))])
        system, inner = file_system(path)
        system.create_dir(os.path.dirname(inner), recursive=True)
        passing = f"{inner}.{uuid.uuid4().hex}"
        with system.open_output_stream(passing, compression=None) as out:
            with pa.ipc.new_file(out, batch.schema) as writer:
                writer.write(batch)
        system.move(passing, inner)

    @classmethod
    def load(cls, path: str) -> Trie:
        """The saved trie, mapped into memory where the shared folder is a mounted one."""
        system, inner = file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        source = pa.memory_map(inner) if local else system.open_input_file(inner)
        batch = pa.ipc.open_file(source).get_batch(0)
        kinds = [np.int64, np.uint8, np.uint64, np.uint32, np.uint8, np.float64]
        arrays = [
            np.frombuffer(column[0].as_buffer(), kinds[n % len(kinds)])
            for n, column in enumerate(batch.columns)
        ]
        levels = []
        for at in range(0, len(arrays), len(kinds)):
            shape, low, high, zeros, codes, book = arrays[at : at + len(kinds)]
            levels.append(Level(EliasFano(int(shape[0]), int(shape[1]), [low, high, zeros]), codes, book))
        return cls(levels)
