"""Sampling documents that read like good ones, by importance resampling."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrow import map_texts
from lotwise.llm.common import as_small_side, saved
from lotwise.llm.ordering import with_total_before

BUCKETS = 1 << 16
# N-grams that a text counts for, whatever its length; else long texts always win or lose.
EVIDENCE = 200

_TOKEN = re.compile(r"\w+|[^\w\s]")


def _hasher():
    """Function from a text to the hash buckets of its words, signs and neighbouring pairs."""
    from lotwise.llm.jaccard_join import _WordHashes

    hashes = _WordHashes()

    def buckets(text: str | None) -> np.ndarray:
        found = _TOKEN.findall(text.lower()) if text else []
        one = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
        two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
        both = np.concatenate([one, two ^ (two >> np.uint64(31))])
        return (both % np.uint64(BUCKETS)).astype(np.int64)

    return buckets


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log odds of each bucket in good text against all text, from counts over all documents.

    Counts leave each task as one row for each bucket it saw and are summed by
    Spark; the caller gets ``BUCKETS`` rows at most.
    """
    marked = docs.select("doc_id", "text").join(
        as_small_side(saved(good.select("doc_id", F.lit(True).alias("good")).distinct(), "good")),
        "doc_id", "left").select("text", F.col("good").isNotNull().alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = _hasher(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"].to_pylist()):
                np.add.at(counts[int(is_good)], buckets(text.as_py()), 1)
        n_all = counts.sum(0)
        seen = np.flatnonzero(n_all)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, n_all[seen], counts[1][seen])],
                                         ["bucket", "n_all", "n_good"])

    rows = (marked.mapInArrow(count, "bucket long, n_all long, n_good long")
            .groupBy("bucket").agg(F.sum("n_all"), F.sum("n_good")).collect())
    counts = np.ones((2, BUCKETS))
    for bucket, n_all, n_good in rows:
        counts[:, bucket] += n_all, n_good
    logs = np.log(counts / counts.sum(1, keepdims=True))
    return logs[1] - logs[0]


def sample_like(docs: DataFrame, good: DataFrame, share: float, seed: int = 5) -> DataFrame:
    """A sample of ``share`` of the documents, drawn by how much they read like ``good`` ones.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``good`` has ``doc_id``; other
    columns are ignored. Two models of hashed words and word pairs, of the good
    text and of all text, give each document a log weight: the mean log ratio of
    its n-grams, for ``EVIDENCE`` n-grams. The documents with the greatest sums
    of log weight and Gumbel noise are a sample without replacement by weight.
    The noise comes from a hash of the id, so reruns agree.

    Returns ``doc_id``, ``log_weight`` and ``draw`` of the sampled documents.
    Texts without a word or sign are never sampled.
    """
    ratios = log_ratios(docs, good)

    def make():
        buckets = _hasher()

        def weigh(texts: list[str | None]) -> list[list[float | None]]:
            found = [buckets(text) for text in texts]
            return [[float(ratios[b].mean()) * EVIDENCE if len(b) else None for b in found]]

        return weigh

    uniform = ((F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5))
               / F.lit(float(1 << 53)))
    # Saved because the range sort reads its input twice.
    weighed = saved(map_texts(docs, make, "log_weight double").where("log_weight is not null"),
                    "weights")
    drawn = (weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
             .withColumn("one", F.lit(1)))
    ranked = with_total_before(drawn, [], [F.col("draw").desc(), F.col("doc_id")], "one", "rank")
    wanted = round(docs.count() * share)
    return ranked.where(F.col("rank") < wanted).select("doc_id", "log_weight", "draw")
