"""Phrases that a text repeats over and over in one place, and texts without the repetitions."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame

from lotwise.llm.arrow import map_texts

# A run holds its phrase this many times at least, and this many words.
TIMES = 4
SHORTEST = 6
# A Fermat prime: transforms of any power of two up to 2**16 exist modulo it.
PRIME = 65_537
GENERATOR = 3
# Sizes above this are transformed in two steps.
RADIX = 64
# Words of the longest block; longer phrases are found by several of its windows.
LONGEST_BLOCK = 32_768
# Words of blocks that are convolved at once.
AT_ONCE = 65_536


def _mod(x: np.ndarray) -> np.ndarray:
    """Residues nearest to 0; exact for whole numbers below 2**52."""
    multiple = x * (1 / PRIME)
    np.rint(multiple, out=multiple)
    multiple *= PRIME
    return np.subtract(x, multiple, out=multiple)


@lru_cache(None)
def _powers(size: int, rows: int, columns: int, sign: int) -> np.ndarray:
    """The root of unity of order ``size`` to the power of row times column."""
    root = pow(GENERATOR, (PRIME - 1) // size * sign % (PRIME - 1), PRIME)
    powers = np.array([pow(root, k, PRIME) for k in range(size)], np.float64)
    return _mod(powers[np.outer(np.arange(rows), np.arange(columns)) % size])


def transform(rows: np.ndarray, sign: int) -> np.ndarray:
    """Number-theoretic transform of each row; ``sign`` -1 undoes 1, but for a factor."""
    m, size = rows.shape
    if size <= RADIX:
        return _mod(rows @ _powers(size, size, size, sign))
    rest = size // RADIX
    part = _mod(np.matmul(_powers(RADIX, RADIX, RADIX, sign), rows.reshape(m, RADIX, rest)))
    part = _mod(part * _powers(size, RADIX, rest, sign))
    return (transform(part.reshape(m * RADIX, rest), sign).reshape(m, RADIX, rest)
            .transpose(0, 2, 1).reshape(m, size))


def _occurrences(values: np.ndarray, starts: np.ndarray, block: int,
                 distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks recur: (index of the start, distance), for distances below ``distance + block``.

    The squared differences between a block and each place of the window after
    it come from one convolution; where they add up to zero, the block recurs.
    """
    size, inverse = 2 * block, pow(2 * block, -1, PRIME)
    found = []
    for at in range(0, len(starts), max(1, AT_ONCE // size)):
        here = starts[at:at + max(1, AT_ONCE // size), None]
        blocks = np.zeros((len(here), size))
        blocks[:, :block] = values[here + np.arange(block)]
        window = values[here + distance + np.arange(size)]
        product = _mod(transform(blocks, -1) * transform(window, 1))
        common = _mod(transform(product, -1)[:, :block] * inverse)
        sums = np.zeros((len(here), size + 1))
        np.cumsum(window * window, 1, out=sums[:, 1:])
        squares = (blocks * blocks).sum(1, keepdims=True) + sums[:, block:size] - sums[:, :block]
        rows, shifts = np.nonzero(_mod(squares - 2 * common) == 0)
        found.append((rows + at, shifts + distance))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (starts, starts)


def _inside(runs: list[tuple[int, int, int]], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which stretches lie within one of the runs."""
    if not runs:
        return np.zeros(len(start), bool)
    known = np.array(sorted((a, a + length) for a, length, _ in runs))
    furthest = np.maximum.accumulate(known[:, 1])
    before = np.searchsorted(known[:, 0], start, "right") - 1
    return (before >= 0) & (furthest[before] >= end)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in texts that lie one after another.

    ``words`` holds a number for each word, ``lengths`` the words of each text.
    Scales double: for phrases of b to 2b - 1 words, blocks of b words are
    looked up in the window after them. A run of such a phrase makes at least
    two neighbouring blocks recur at one distance, from which it is extended
    word by word. Stretches within a run of a shorter phrase only repeat that
    run, so few are extended in any text.
    """
    ends = np.cumsum(lengths)
    begins = ends - lengths
    values = np.random.default_rng(7).integers(-PRIME // 2, PRIME // 2, words.max(initial=0) + 1)
    runs, scale = [], 1
    while len(lengths) and lengths.max() >= TIMES * scale:
        block = min(scale, LONGEST_BLOCK)
        long = lengths >= max(TIMES * scale, SHORTEST)
        blocks = np.where(long, (lengths - scale) // block, 0)
        number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        text = np.repeat(np.arange(len(lengths)), blocks)
        starts = begins[text] + number * block
        padded = np.concatenate([values[words], np.zeros(2 * scale + 2 * block)]).astype(np.float64)
        hits = [_occurrences(padded, starts, block, d) for d in range(scale, 2 * scale, block)]
        at, distance = (np.concatenate(x) for x in zip(*hits))
        fits = starts[at] + distance + block <= ends[text[at]]
        at, distance = at[fits], distance[fits]
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        new = np.ones(len(at), bool)
        new[1:] = ((np.diff(distance) != 0) | (np.diff(starts[at]) != block)
                   | (np.diff(text[at]) != 0))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        wide = (last - first + 1) * block >= 2 * scale
        first, last = first[wide], last[wide]
        open_ = ~_inside(runs, starts[at[first]], starts[at[last]] + block + distance[first])
        found = set()
        for a, b in zip(first[open_], last[open_]):
            period, of = int(distance[a]), text[at[a]]
            low = max(starts[at[a]] - block, begins[of])
            high = min(starts[at[b]] + 2 * block, ends[of] - period)
            differ = np.flatnonzero(words[low:high] != words[low + period:high + period])
            edges = np.concatenate([[-1], differ, [high - low]])
            for left, right in zip(edges[:-1], edges[1:]):
                length = int(right - left - 1) + period
                if length >= max(SHORTEST, TIMES * period):
                    found.add((int(low + left + 1), length, period))
        found = sorted(found)
        if found:
            start, length, _ = np.array(found).T
            inside = _inside(runs, start, start + length)
            runs += [run for run, known in zip(found, inside) if not known]
        scale *= 2
    return sorted(runs)


def _collapse(texts: list[str | None]) -> list[list]:
    """Runs of each text and its words without the repetitions."""
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    numbers = defaultdict(count().__next__)
    lengths = np.array([len(words) for words in split], np.int64)
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
    begins = np.cumsum(lengths) - lengths
    runs = [[] for _ in texts]
    for start, length, period in find_runs(flat, lengths):
        text = int(np.searchsorted(begins, start, "right")) - 1
        runs[text].append((start - int(begins[text]), length, period))
    left = []
    for words, found in zip(split, runs):
        if found:
            keep = np.ones(len(words), bool)
            for start, length, period in found:
                keep[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        left.append(b" ".join(words).decode("utf-8", "surrogatepass"))
    return [list(map(len, split)), runs, left]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated phrases in each text, and the text with each phrase left once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    divided by ASCII white space and numbered from 0. A run is a stretch of
    words that repeats its first ``period`` words at least ``TIMES`` times, has
    ``SHORTEST`` words or more, no shorter period, and can't be made longer.
    Returns

    * ``doc_id`` and ``n_words``,
    * ``runs``: array of (start, length, period), by start and then period,
    * ``text``: the words, joined by single blanks, without those that lie in
      a run after its first ``period`` words.

    Null and empty texts have no words, no runs and an empty ``text``.
    """
    return map_texts(docs, lambda: _collapse,
                     "n_words long, runs array<struct<start:long,length:long,period:long>>, "
                     "text string")
