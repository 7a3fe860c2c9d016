"""Documents whose sets of word n-grams are alike (Jaccard), by MinHash banding."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.common import as_small_side, saved
from lotwise.llm.components import components
from lotwise.llm.shingles import Shingles, choose_bands, mixed
from lotwise.llm.similar import linked_items, shared_buckets

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
# Similarity that unrelated documents may have, through phrases they share.
BACKGROUND = 0.02
# Words of text hashed at once.
BLOCK = 50_000

_WORD = re.compile(r"\w+")


class _WordHashes(dict):
    """Word to 64-bit hash; forgets everything when it grows too large."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) | 1
        return value


def shingled(texts: Iterator[str | None], width: int) -> Iterator[tuple[list[int], Shingles]]:
    """Word n-grams of texts, some texts at a time, with the positions of these texts.

    Texts are lower-cased; words are runs of letters, digits and underscores.
    Texts without a word are left out.
    """
    hashes = _WordHashes()
    rows, sequences, words = [], [], 0
    for row, text in enumerate(texts):
        found = _WORD.findall(text.lower()) if text else []
        if found:
            rows.append(row)
            sequences.append(np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)))
            words += len(found)
        if words >= BLOCK:
            yield rows, Shingles.of_values(sequences, width)
            rows, sequences, words = [], [], 0
    if rows:
        yield rows, Shingles.of_values(sequences, width)


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, item, size, bands); ``item`` stands for the set of n-grams, 0 for an empty one."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            seen = np.zeros(len(ids), bool)
            for at, shingles in shingled((t.as_py() for t in batch["text"]), width):
                seen[at] = True
                sets = shingles.sets()
                item = np.array([mixed(s).sum() for s in sets], np.uint64) | np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(item.view(np.int64)),
                     pa.array([len(s) for s in sets], pa.int32()),
                     pa.array(list(shingles.bands(bands, rows)), pa.list_(pa.int64()))],
                    ["doc_id", "item", "size", "bands"])
            rest = ids[~seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rest), pa.array(np.zeros(len(rest), np.int64)),
                 pa.array(np.zeros(len(rest), np.int32)),
                 pa.array([[]] * len(rest), pa.list_(pa.int64()))],
                ["doc_id", "item", "size", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, item long, size int, bands array<long>")


def jaccard_join(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                 width: int = WORDS) -> DataFrame:
    """Links between documents of similarity ``threshold`` or more, one row per document.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns

    * ``doc_id``,
    * ``class_id``: least doc_id reachable over links, the document's own without any,
    * ``n_links``: other documents that it is directly linked to, exact copies included.

    Documents with the same set of n-grams are one item, compared once. Items
    meet in MinHash bands, of which there are enough for a pair right at the
    threshold to meet with odds ``recall``; each meeting is checked on the full
    sets. A text of fewer words than ``width`` is one n-gram; null, empty and
    wordless texts link with nothing.
    """
    bands, rows = choose_bands(threshold, recall, BACKGROUND)
    signed = saved(_signatures(docs, width, bands, rows), "signatures")
    items = saved(signed.where("item != 0").groupBy("item")
                  .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")), "items")

    def texts_of(places: DataFrame) -> DataFrame:
        chosen = saved(places.join(items, "item").withColumnRenamed("copies", "weight"), "chosen")
        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
            as_small_side(chosen), "doc_id")

    def sets_of(texts: list[str]) -> list[np.ndarray]:
        return [s for _, shingles in shingled(iter(texts), width) for s in shingles.sets()]

    links = saved(linked_items(shared_buckets(signed.where("item != 0")), texts_of, sets_of,
                               threshold), "links")
    roots = components(links.select(F.col("item").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    grouped = saved(items.join(roots.withColumnRenamed("node", "item"), "item", "left")
                    .join(counts, "item", "left")
                    .select("item", F.coalesce("root", "item").alias("root"), "doc_id",
                            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
                            .alias("n_links")), "items")
    classes = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    of_item = grouped.drop("doc_id").join(classes, "root").drop("root")
    return signed.select("doc_id", "item").join(of_item, "item", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with one left of each class of near copies, all columns kept."""
    spare = jaccard_join(docs, threshold).where("doc_id != class_id").select("doc_id")
    return docs.join(as_small_side(saved(spare, "spare")), "doc_id", "left_anti").select(docs.columns)
