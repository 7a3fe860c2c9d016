"""Hashed n-grams of many sequences at once, and MinHash bands over them."""

from __future__ import annotations

import math

import numpy as np

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
# The low bits of a bucket hold its band.
BAND_BITS = 6


def choose_bands(threshold: float, recall: float, background: float,
                 false_rate: float = 1e-6) -> tuple[int, int]:
    """(bands, rows) for which a pair at ``threshold`` shares a band with odds ``recall``.

    Rows are as few as keep two unrelated items, of similarity ``background``,
    from agreeing on one band more often than ``false_rate``.
    """
    rows = max(1, math.ceil(math.log(false_rate) / math.log(background) - 1e-9))
    bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
    if bands > 1 << BAND_BITS:
        raise ValueError(f"{bands} bands are needed; {1 << BAND_BITS} are possible")
    return bands, rows


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _windows(values: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of each run of ``width`` values, from hashes of half the width."""
    if width == 1:
        return values
    half = width // 2
    part = _windows(values, half)
    n = len(values) - width + 1
    with np.errstate(over="ignore"):
        out = part[:n] * _PRIME ** np.uint64(half) + part[half:half + n]
        return out * _PRIME + values[width - 1:] if width % 2 else out


class Shingles:
    """The n-grams of a list of sequences of 64-bit values.

    Sequences shorter than ``width`` have one n-gram, the whole sequence; empty
    ones must be left out by the caller.
    """

    def __init__(self, flat: np.ndarray, lengths: np.ndarray, width: int):
        """``flat`` holds the sequences, each followed by ``width - 1`` zeros."""
        counts = np.maximum(lengths - width + 1, 1)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        # N-grams that reach from one sequence into the next are left out.
        skipped = np.cumsum(lengths + width - 1) - (lengths + width - 1) - self.starts
        own = np.arange(counts.sum()) + np.repeat(skipped, counts)
        self.hashes = mixed(_windows(flat.astype(np.uint64), width)[own])

    @classmethod
    def of_texts(cls, texts: list[str], width: int) -> Shingles:
        """Character n-grams."""
        gap = "\0" * (width - 1)
        flat = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
        return cls(flat, np.fromiter(map(len, texts), np.int64, len(texts)), width)

    @classmethod
    def of_values(cls, sequences: list[np.ndarray], width: int) -> Shingles:
        """N-grams of values such as word hashes."""
        gap = np.zeros(width - 1, np.uint64)
        flat = np.concatenate([part for s in sequences for part in (s, gap)])
        return cls(flat, np.fromiter(map(len, sequences), np.int64, len(sequences)), width)

    def sets(self) -> list[np.ndarray]:
        """The sorted distinct n-grams of each sequence."""
        grams, cuts = self.hashes.copy(), list(zip(self.starts.tolist(), self.ends.tolist()))
        for a, b in cuts:
            grams[a:b].sort()
        new = np.append(True, grams[1:] != grams[:-1])
        new[self.starts] = True
        return [grams[a:b][new[a:b]] for a, b in cuts]

    def bands(self, bands: int, rows: int) -> np.ndarray:
        """Bucket of each sequence in each band, as an array (sequences, bands) of longs."""
        rng = np.random.default_rng(20240229)
        factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        short = (self.hashes >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(self.starts), bands), np.uint64)
        for band in range(bands):
            key = np.full(len(self.starts), band + 1, np.uint64)
            for factor in factors[band * rows:(band + 1) * rows]:
                least = np.minimum.reduceat(short * factor, self.starts)
                key = mixed(key * _PRIME + least)
            out[:, band] = (key << np.uint64(BAND_BITS)) | np.uint64(band)
        return out.view(np.int64)
