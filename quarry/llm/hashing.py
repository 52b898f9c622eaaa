"""Hashes of many substrings at once, over the bytes of a slice of texts."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class SubstringHasher:
    """64-bit hashes of any substrings of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data), _BASE)
        powers[:1] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers, out=self.sums[1:])
        self.back = np.full(len(data) + 1, _INVERSE)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def joined_bytes(texts: list[str | None], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as UTF-8 with the byte ``gap`` before, between and after them, and the position
    after each text. Null counts as empty."""
    parts = [(t or "").encode() for t in texts]
    mark = bytes([gap])
    data = np.frombuffer(mark + mark.join(parts) + mark, np.uint8)
    return data, np.cumsum([len(p) + 1 for p in parts])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; the first and last value must be False."""
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    return change[::2], change[1::2]
