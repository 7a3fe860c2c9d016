"""Similar items by MinHash: items that share a band are compared on their full n-gram sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.common import as_small_side, chunk_pairs, saved
from lotwise.llm.shingles import BAND_BITS

# N-grams on one side of a comparison, so that a task holds a few MB however large a group is.
CELL_GRAMS = 200_000
# Characters whose n-grams are made at once.
BLOCK_CHARS = 500_000
# Columns of the incidence matrix held at once.
COLUMNS = 8192

LINKS = "item long, n_links long, root long"


def shared_buckets(bands: DataFrame) -> DataFrame:
    """(item, bucket, size) for the buckets that hold two different items or more.

    ``bands`` has (item long, size int, bands array<long>); repeated rows of an
    item count once. Items that agree on several bands would meet in several
    buckets of the same members; one such bucket is kept.
    """
    spread = bands.select("item", "size", F.explode("bands").alias("bucket"))
    several = saved(spread.groupBy("bucket").agg(F.min("item").alias("a"), F.max("item").alias("b"))
                    .where("a != b").select("bucket"), "buckets")
    return _without_repeats(
        saved(spread.join(as_small_side(several), "bucket").distinct(), "members"))


def shared_buckets_of_distinct(bands: DataFrame) -> DataFrame:
    """``shared_buckets`` for items of which each task has hardly any twice.

    Then nothing is gained by adding up buckets before the shuffle, and one
    shuffle of all rows both finds the shared buckets and gathers their items.
    """
    bucket = Window.partitionBy("bucket")
    members = (bands.select("item", "size", F.explode("bands").alias("bucket"))
               .select("*", F.min("item").over(bucket).alias("a"), F.max("item").over(bucket).alias("b"))
               .where("a != b").select("item", "size", "bucket").distinct())
    return _without_repeats(saved(members, "members"))


def _without_repeats(members: DataFrame) -> DataFrame:
    """One of the buckets that have the same members."""
    alike = members.groupBy("bucket").agg(F.count("*").alias("n"),
                                          F.bit_xor(F.xxhash64("item")).alias("who"))
    kept = saved(alike.groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
                 .select("bucket"), "buckets")
    return members.join(as_small_side(kept), "bucket")


def comparison_places(members: DataFrame) -> DataFrame:
    """(item, places): the cells in which each item is to be compared.

    A bucket is cut into chunks of about ``CELL_GRAMS`` n-grams, and each pair
    of chunks is a cell of its own: a huge group spreads over many tasks.
    """
    chunks = members.groupBy("bucket").agg(
        F.ceil(F.sum("size") / F.lit(CELL_GRAMS)).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("item"), F.col("chunks")).cast("int")
    return (members.join(chunks, "bucket")
            .select("item", F.struct("bucket", chunk.alias("chunk"), "chunks").alias("place"))
            .groupBy("item").agg(F.collect_list("place").alias("places")))


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each set of ``a`` shares with each set of ``b``."""
    grams, where = np.unique(np.concatenate(a + b), return_inverse=True)
    rows = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in a + b])
    order = np.argsort(where, kind="stable")
    rows, where = rows[order], where[order]
    total = np.zeros((len(a), len(b)), np.float32)
    cuts = np.searchsorted(where, np.arange(0, len(grams) + COLUMNS, COLUMNS))
    for block, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        seen = np.zeros((len(a) + len(b), min(COLUMNS, len(grams) - block * COLUMNS)), np.float32)
        seen[rows[start:end], where[start:end] - block * COLUMNS] = 1
        total += seen[:len(a)] @ seen[len(a):].T
    return total


def _first_meeting(a: np.ndarray, b: np.ndarray, bucket: int) -> np.ndarray:
    """Which pairs share no bucket of an earlier band than this one's."""
    first = np.ones((len(a), len(b)), bool)
    for band in range(bucket & ((1 << BAND_BITS) - 1)):
        first &= (a[:, band, None] != b[None, :, band]) | (a[:, band, None] == 0)
    return first


def _roots(linked: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Least item that each item reaches over the links of a symmetric matrix."""
    roots = items
    while True:
        reached = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(1))
        if (reached == roots).all():
            return roots
        roots = reached


def _compare_two(bucket: int, members: list[dict], grams: list[np.ndarray], threshold: float):
    """``_compare`` for the many cells of just two members."""
    first, second = members
    common = np.intersect1d(*grams, assume_unique=True).size
    band = (1 << BAND_BITS) - 1
    met = min(b & band for b in {*first["buckets"]} & {*second["buckets"]})
    if met != bucket & band or common < threshold * (sum(map(len, grams)) - common):
        return [], [], []
    items = [first["item"], second["item"]]
    return items, [second["weight"], first["weight"]], [min(items)] * 2


def _compare(cell: tuple[int, int, int], members: list[dict], grams: list[np.ndarray],
             threshold: float):
    """Links of one cell, as (items, weighted link counts, roots)."""
    bucket, low, high = cell
    if len(members) == 2 and low == high:
        return _compare_two(bucket, members, grams, threshold)
    order = sorted(range(len(members)), key=lambda i: members[i]["chunk"] != low)
    members, grams = [members[i] for i in order], [grams[i] for i in order]
    items, weights = (np.array([m[name] for m in members]) for name in ("item", "weight"))
    buckets = np.zeros((len(items), 1 << BAND_BITS), np.int64)
    for row, member in enumerate(members):
        own = np.array(member["buckets"])
        buckets[row, own & ((1 << BAND_BITS) - 1)] = own
    split = len(items) if low == high else sum(m["chunk"] == low for m in members)
    left, right = slice(0, split), slice(0 if low == high else split, None)
    if not split or not grams[right]:
        return [], [], []
    common = _common(grams[left], grams[right])
    sizes = np.array([len(g) for g in grams])
    union = sizes[left, None] + sizes[None, right] - common
    close = (common >= threshold * union) & (items[left, None] != items[None, right])
    linked = np.zeros((len(items), len(items)), bool)
    linked[left, right] = close & _first_meeting(buckets[left], buckets[right], bucket)
    linked |= linked.T
    some = linked.any(1)
    return items[some], (linked @ weights)[some], _roots(linked, items)[some]


def linked_items(members: DataFrame, texts_of: Callable[[DataFrame], DataFrame],
                 sets_of: Callable[[list[str]], list[np.ndarray]], threshold: float) -> DataFrame:
    """(item, n_links, root) rows whose sums and unions give each item's links.

    ``texts_of`` gets (item, places) and returns them with ``text`` and
    ``weight`` (how many links the item counts for); ``sets_of`` makes texts
    into their whole n-gram sets. A pair is counted in the first bucket it
    shares. Links leave a cell as counts and as a spanning forest, never as
    pairs.
    """
    texts = texts_of(saved(comparison_places(members), "places"))
    cells = chunk_pairs(
        texts.select("item", "weight", "text", F.col("places.bucket").alias("buckets"),
                     F.explode("places").alias("place"))
        .select("item", "weight", "text", "buckets", "place.*"),
        ["item", "weight", "text", "buckets"])

    def links_of(cells: list[tuple[tuple[int, int, int], list[dict]]]) -> pa.RecordBatch:
        sets = iter(sets_of([m["text"] for _, members in cells for m in members]))
        links = [_compare(cell, members, list(islice(sets, len(members))), threshold)
                 for cell, members in cells]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.asarray(x, np.int64) for x in column]))
             for column in zip(*links)],
            ["item", "n_links", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, chars = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch["members"][row].as_py()
                waiting.append((tuple(batch[n][row].as_py() for n in ("bucket", "low", "high")),
                                members))
                chars += sum(len(m["text"]) for m in members)
                if chars >= BLOCK_CHARS:
                    yield links_of(waiting)
                    waiting, chars = [], 0
        if waiting:
            yield links_of(waiting)

    return cells.mapInArrow(compare, LINKS)
