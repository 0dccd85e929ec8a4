"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x2545F4914F6CDD1D  # odd, so it has an inverse modulo 2**64
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random number for each byte, with A-Z as a-z."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of a number modulo 2**64, kept for the next call."""
    if len(POWERS.get(base, ())) < size:
        steps = np.full(size + size // 8, base, np.uint64)
        steps[0] = 1
        POWERS[base] = np.cumprod(steps)
    return POWERS[base]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of many texts, cut at bytes where ``apart`` is true, with hashes of their parts."""

    def __init__(self, texts: list[bytes], apart: np.ndarray = WHITE):
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        cut = apart[data]
        self.starts = np.flatnonzero(cut[:-1] & ~cut[1:]) + 1
        self.ends = np.flatnonzero(~cut[:-1] & cut[1:]) + 1
        text_ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.empty(0, np.int64)
        self.text_ends = np.searchsorted(self.starts, text_ends + 1)
        size = len(data) + 1
        # Differences of a running sum of byte values times powers, shifted back to the start.
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values()[data] * powers(BASE, size)[:len(data)], out=self.sums[1:])
        self.inverse = powers(pow(BASE, -1, 1 << 64), size)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """The hash of every word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        sums = self.sums[ends] - self.sums[self.starts]
        return mix(sums * self.inverse[self.starts] + (ends - self.starts).astype(np.uint64))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted, distinct shingles of each text. A text with fewer than ``words`` words is one
    shingle as a whole, and one without any word has none."""
    found = Words(texts)
    hashes, ends = found.hashes(), found.text_ends
    joined = hashes[:max(0, len(hashes) - words + 1)]
    for i in range(1, words):
        joined = mix(joined * MIX + hashes[i:len(hashes) - words + 1 + i])
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= words:
            sets.append(np.unique(joined[start:end - words + 1]))
        elif end > start:
            whole = hashes[start:start + 1]
            for i in range(start + 1, end):
                whole = mix(whole * MIX + hashes[i:i + 1])
            sets.append(mix(whole + np.uint64(end - start)))
        else:
            sets.append(joined[:0])
        start = end
    return sets
