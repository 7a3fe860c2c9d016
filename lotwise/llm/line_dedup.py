"""Removing lines that repeat, exactly or nearly, anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.common import as_small_side, saved
from lotwise.llm.components import components
from lotwise.llm.shingles import Shingles, choose_bands
from lotwise.llm.similar import linked_items, shared_buckets_of_distinct

# Short, so that a changed word leaves most n-grams of a short line as they were.
CHARS = 5
THRESHOLD = 0.8
RECALL = 0.99
# Similarity that unrelated lines may have, through syllables and words they share.
BACKGROUND = 0.04
# Unrelated lines that a line may meet in one band, on average, however many lines there are.
CHANCE = 0.05
# Characters hashed at once.
BLOCK = 200_000
# Distinct lines that a task remembers.
SEEN = 1_000_000


def _item(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))


def _lines(texts: Iterator[str | None]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Lines that aren't blank, some at a time: rows of their texts, line numbers and lines."""
    rows, numbers, lines, chars = [], [], [], 0
    for row, text in enumerate(texts):
        for number, line in enumerate(text.split("\n") if text else ()):
            if line and not line.isspace():
                rows.append(row)
                numbers.append(number)
                lines.append(line)
                chars += len(line)
            if chars >= BLOCK:
                yield rows, numbers, lines
                rows, numbers, lines, chars = [], [], [], 0
    if lines:
        yield rows, numbers, lines


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(doc_id, line, item, size, bands) for every line that isn't blank.

    A line that its task has seen before has no bands, so that one found in
    every document weighs no more than one for each task.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for at, numbers, lines in _lines(t.as_py() for t in batch["text"]):
                items = list(map(_item, lines))
                if len(seen) > SEEN:
                    seen.clear()
                new = np.zeros(len(lines), bool)
                for i, item in enumerate(items):
                    if item not in seen:
                        seen.add(item)
                        new[i] = True
                sizes = np.maximum(np.fromiter(map(len, lines), np.int32) - CHARS + 1, 1)
                fresh = [lines[i] for i in np.flatnonzero(new)]
                buckets = (Shingles.of_texts(fresh, CHARS).bands(bands, rows) if fresh
                           else np.zeros((0, bands), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(numbers, pa.int32()),
                     pa.array(np.array(items, np.uint64).view(np.int64)), pa.array(sizes),
                     pa.ListArray.from_arrays(
                         np.concatenate([[0], np.cumsum(new)]).astype(np.int32) * bands,
                         buckets.ravel())],
                    ["doc_id", "line", "item", "size", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, line int, item long, size int, bands array<long>")


def _line_texts(docs: DataFrame, signed: DataFrame):
    """Reads chosen lines, each from the first document that has it."""

    def texts_of(places: DataFrame) -> DataFrame:
        first = (signed.select("item", "doc_id", "line").join(as_small_side(places.select("item")), "item")
                 .groupBy("item").agg(F.min(F.struct("doc_id", "line")).alias("at")))
        chosen = saved(first.select("item", "at.*").groupBy("doc_id")
                       .agg(F.collect_list(F.struct("line", "item")).alias("chosen")), "chosen")
        lines = (docs.select(F.col("doc_id").cast("long"), F.split("text", "\n").alias("lines"))
                 .join(as_small_side(chosen, F.sum(F.size("chosen"))), "doc_id"))
        return (lines.select("lines", F.explode("chosen").alias("at"))
                .select("at.item", F.get("lines", "at.line").alias("text"), F.lit(1).alias("weight"))
                .join(as_small_side(places, F.sum(F.size("places"))), "item"))

    return texts_of


def _sets_of(texts: list[str]) -> list[np.ndarray]:
    return Shingles.of_texts(texts, CHARS).sets()


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD,
                   recall: float = RECALL) -> DataFrame:
    """(doc_id, lines): numbers, from 0, of the lines to remove from each document.

    Lines are alike if the sets of their ``CHARS``-character n-grams are
    (Jaccard, ``threshold`` or more); candidates come from MinHash bands, enough
    of them to find a pair right at the threshold with odds ``recall``. Of all
    lines joined by likeness, directly or over others, the first one stays, by
    doc_id and place. Blank lines always stay.
    """
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 1
    bands, rows = choose_bands(threshold, recall, BACKGROUND, CHANCE / lines)
    signed = saved(_signatures(docs, bands, rows), "lines")
    links = linked_items(shared_buckets_of_distinct(signed), _line_texts(docs, signed), _sets_of, threshold)
    roots = components(links.select(F.col("item").alias("a"), F.col("root").alias("b")))
    placed = (signed.select("doc_id", "line", "item")
              .join(as_small_side(saved(roots.withColumnRenamed("node", "item"), "roots")),
                    "item", "left")
              .select("doc_id", "line", F.coalesce("root", "item").alias("root")))
    first = (placed.groupBy("root")
             .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    lead = (placed.join(as_small_side(saved(first, "repeated")), "root"))
    # The first document may hold several of the lines itself; its first one stays.
    inside = (lead.where("doc_id = first_doc").groupBy("root").agg(F.min("line").alias("first_line")))
    return (lead.join(as_small_side(saved(inside, "kept")), "root")
            .where("doc_id != first_doc or line != first_line")
            .groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("lines")))


def dedup_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one line left of each set of like lines; see ``repeated_lines``.

    ``docs`` has ``doc_id`` (unique) and ``text``. Every document and column
    stays; ``text`` loses its repeated lines (a null text stays null) and
    ``lines_removed`` tells how many. A text of repeated lines alone is empty.
    """
    # One flag for each line up to the last removed one, so that a text is passed over once.
    flags = F.flatten(F.transform("lines", lambda line, at: F.concat(
        F.array_repeat(F.lit(False), line - F.coalesce(F.get("lines", at - 1), F.lit(-1)) - 1),
        F.array(F.lit(True)))))
    removed = saved(repeated_lines(docs, threshold)
                    .select("doc_id", flags.alias("gone"), F.size("lines").alias("n")), "removed")
    text, n = F.col("own.text"), F.col("removed.n")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.coalesce(
        F.get("removed.gone", at), F.lit(False))), "\n")
    # A flag takes a byte, a sixteenth of a narrow row.
    held = F.count("*") + F.sum(F.size("gone")) / 16
    return docs.alias("own").join(
        as_small_side(removed, held).alias("removed"),
        F.col("own.doc_id") == F.col("removed.doc_id"), "left").select(
        *[F.col(f"own.`{c}`") for c in docs.columns if c not in ("text", "lines_removed")],
        F.when(n > 0, left).otherwise(text).alias("text"),
        F.coalesce(n, F.lit(0)).alias("lines_removed"))
