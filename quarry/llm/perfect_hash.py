"""Minimal perfect hashing: each key of a known set gets its own number, without gaps.

The keys are dealt into blocks, which are built independently. In a block every key tries one
place of a bit row twice as long as the number of keys; keys alone on their place stay there, the
others try again in a shorter row. A key's number is the number of taken places before its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.hashing import mix

_SPREAD = 1_540_483_477
_TRY = 0x9E3779B97F4A7C15


def block_of(key: str, blocks: int) -> Column:
    """The block of a key below 2^32, as in ``PerfectHash``."""
    return F.shiftright(F.col(key).cast("long") * F.lit(_SPREAD), 16) % blocks


def _places(keys: np.ndarray, level: int, size) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level * _TRY % (1 << 64))) % np.asarray(size, np.uint64)).astype(np.int64)


def build_block(keys: np.ndarray) -> tuple[list[int], bytes, np.ndarray]:
    """Lengths of the bit rows, the rows as bytes, and the (different) keys by their number."""
    rows, placed, rest = [], [], np.asarray(keys)
    while len(rest):
        at = _places(rest, len(rows), 2 * len(rest))
        alone = np.bincount(at, minlength=2 * len(rest)) == 1
        rows.append(alone)
        stays = alone[at]
        placed.append(rest[stays][np.argsort(at[stays])])
        rest = rest[~stays]
    bits = np.concatenate([np.zeros(0, bool), *rows])
    bits = np.append(bits, np.zeros(-len(bits) % 64, bool))
    return [len(r) for r in rows], np.packbits(bits, bitorder="little").tobytes(), np.concatenate([np.zeros(0, rest.dtype), *placed])


class PerfectHash:
    """Numbers the keys of consecutive blocks from ``first`` on, out of ``blocks`` in all."""

    def __init__(self, parts: Sequence[tuple[list[int], bytes]], first: int, blocks: int):
        self.first, self.blocks = first, blocks
        self.words = np.frombuffer(b"".join(bits for _, bits in parts), np.uint64)
        taken = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(taken) - taken
        self.size = int(taken.sum())
        levels = max((len(sizes) for sizes, _ in parts), default=0)
        self.sizes = np.zeros((levels, len(parts)), np.int64)
        for n, (sizes, _) in enumerate(parts):
            self.sizes[:len(sizes), n] = sizes
        starts = np.cumsum([0] + [len(bits) * 8 for _, bits in parts])[:-1]
        self.starts = starts + np.cumsum(self.sizes, axis=0) - self.sizes

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that aren't in the set."""
        found = np.full(len(keys), -1, np.int64)
        block = (keys.astype(np.int64) * _SPREAD >> 16) % self.blocks - self.first
        left = np.flatnonzero((block >= 0) & (block < self.sizes.shape[1]))
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            left = left[sizes[block[left]] > 0]
            own = block[left]
            at = starts[own] + _places(keys[left], level, sizes[own])
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[taken]] = (self.before[at >> 6] + np.bitwise_count(lower))[taken]
            left = left[~taken]
        return found
