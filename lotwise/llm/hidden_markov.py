"""How likely texts are under a hidden Markov model learned from a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrow import map_texts
from lotwise.llm.common import at_most, saved

STATES = 12
# Most frequent words, each with probabilities of its own in every state; the rest share one.
WORDS = 50_000
# Parts of the corpus after each of which the model is improved, and passes over all parts.
PARTS = 8
PASSES = 2
# Words in one piece of a text while learning.
PIECE = 64
# Words whose expected counts are taken at once.
BLOCK = 300_000
# Occurrences that each state is given beforehand, dealt out as words are in the whole corpus.
PRIOR = 100.0
# Share of an occurrence given to every word, and to one unknown word.
UNSEEN = 0.1
# Distinct words that a task counts before it hands them on.
HELD = 200_000
# The end of a text; no word is empty.
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


@dataclass
class Model:
    """Probabilities: (states), (states from, to) and (states, words)."""

    start: np.ndarray
    onward: np.ndarray
    emitted: np.ndarray

    @classmethod
    def random(cls, states: int, frequency: np.ndarray) -> Model:
        """States that tend to last and whose words differ a little."""
        rng = np.random.default_rng(20240401)
        emitted = frequency * rng.gamma(2.0, 0.5, (states, len(frequency)))
        return cls(np.full(states, 1 / states), np.full((states, states), 0.3 / states)
                   + 0.7 * np.eye(states), emitted / emitted.sum(1, keepdims=True))

    @classmethod
    def of_counts(cls, counts: np.ndarray, frequency: np.ndarray) -> Model:
        """The most likely model for ``expected_counts``, drawn towards the words' frequency."""
        states = counts.shape[1]
        start, onward, emitted = counts[0], counts[1:states + 1], counts[states + 1:].T
        emitted = emitted + PRIOR * frequency
        return cls((start + 1) / (start + 1).sum(), (onward + 1) / (onward + 1).sum(1, keepdims=True),
                   emitted / emitted.sum(1, keepdims=True))


def _columns(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many have a token at each position."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")


def expected_counts(words: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """How often each state is expected to start a text, to follow each other one and to emit each word.

    ``words`` holds texts one after another. Forward and backward probabilities
    are taken over pieces of ``PIECE`` words at once; a piece within a text
    starts from the states as they are spread over the corpus. Rows: starts,
    then one for each state before, then one for each word.
    """
    states, vocabulary = model.emitted.shape
    onward, emitted = model.onward.astype(np.float32), model.emitted.astype(np.float32)
    spread = np.linalg.matrix_power(model.onward, 64)[0]
    pieces = -(-lengths // PIECE)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(np.cumsum(lengths) - lengths, pieces) + number * PIECE
    sizes = np.minimum(np.repeat(lengths, pieces) - number * PIECE, PIECE)
    order, held = _columns(sizes)
    begins, first = begins[order], number[order] == 0
    after = np.where(first, model.start[:, None], spread[:, None]).astype(np.float32)
    forward, scales, seen = [], [], []
    for step, n in enumerate(held):
        seen.append(words[begins[:n] + step])
        here = (onward.T @ forward[-1][:, :n] if step else after) * emitted[:, seen[-1]]
        scales.append(here.sum(0))
        forward.append(here / scales[-1])
    moves = np.zeros((states, states))
    behind = np.ones_like(after)
    for step in range(len(held) - 1, 0, -1):
        n = held[step]
        ahead = emitted[:, seen[step]] * behind[:, :n] / scales[step]
        forward[step] *= behind[:, :n]
        moves += forward[step - 1][:, :n] @ ahead.T
        behind[:, :n] = onward @ ahead
    counts = np.zeros((1 + states + vocabulary, states))
    if len(held):
        forward[0] *= behind
        counts[0] = forward[0][:, first].sum(1)
        counts[1:states + 1] = moves * model.onward
        seen = np.concatenate(seen)
        for state in range(states):
            counts[states + 1:, state] = np.bincount(
                seen, np.concatenate([f[state] for f in forward]), vocabulary)
    return counts


def log_likelihood(words: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """log10 of each text's probability, by the scaled forward recursion over the whole text."""
    order, held = _columns(lengths)
    begins = (np.cumsum(lengths) - lengths)[order]
    found = np.zeros(len(lengths))
    here = model.start[:, None]
    for step, n in enumerate(held):
        before = model.onward.T @ here[:, :n] if step else here
        here = before * model.emitted[:, words[begins[:n] + step]]
        scale = here.sum(0)
        here /= scale
        found[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = found
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, their ends included as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(tokens(text.as_py()))
                if len(held) >= HELD:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
            ["word", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _learn(pieces: DataFrame, frequency: np.ndarray, states: int) -> Model:
    """Baum-Welch: each part's expected counts replace its earlier ones, then the model follows."""
    names = [f"s{k}" for k in range(states)]
    model = Model.random(states, frequency)
    held = [np.zeros((1 + states + len(frequency), states)) for _ in range(PARTS)]
    for turn in range(PARTS * PASSES):
        shared = pieces.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                lengths = np.asarray(batch["words"].value_lengths(), np.int64)
                words = np.asarray(batch["words"].flatten(), np.int64)
                ends = np.cumsum(lengths)
                cuts = np.unique(np.searchsorted(ends, np.arange(BLOCK, len(words), BLOCK)))
                for own in np.split(np.arange(len(lengths)), cuts):
                    if own.size:
                        counts = expected_counts(
                            words[ends[own[0]] - lengths[own[0]]:ends[own[-1]]], lengths[own],
                            shared.value)
                        total = counts if total is None else total + counts
            if total is not None:
                some = np.flatnonzero(total.any(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), *map(pa.array, total[some].T.astype(np.float32))],
                    ["row", *names])

        part = turn % PARTS
        found = (pieces.where(F.col("part") == part).select("words")
                 .mapInArrow(expect, "row long, " + ", ".join(f"{n} float" for n in names))
                 .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
        held[part][:] = 0
        held[part][found["row"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], 1)
        model = Model.of_counts(sum(held), frequency)
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, learned_from: Column, states: int = STATES,
                words: int = WORDS) -> DataFrame:
    """log10 probability of every text under a hidden Markov model of some of them.

    ``docs`` has ``doc_id`` (unique) and ``text``; ``learned_from`` is true for
    the texts to learn from. Each text is a sequence of words and an end; a null
    text is empty. Returns

    * ``doc_id``, ``n_tokens`` and ``n_known`` (tokens that occur in the texts learned from),
    * ``train_tokens``: all tokens learned from,
    * ``base_score``: log10 probability if words were drawn one by one by their frequency,
    * ``score``: log10 probability under the model.

    States emit one of at most ``words`` frequent words or a rare word, which is then
    drawn by its frequency among rare words. Counts cover every text; those of
    rare words are joined by a shuffle, so any number of them may exist.
    Without texts to learn from all scores are 0.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(learned_from, F.lit(False)).alias("learned"))
    counted = saved(count_words(rows.where("learned")), "words")
    n, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counted.where(at_most(counted, "n", words)).toArrow().sort_by("word")
    known = frequent["n"].to_numpy().astype(np.float64)
    number = dict(zip(frequent["word"].to_pylist(), range(len(frequent))))
    rare, all_mass = len(number), n + UNSEEN * (distinct + 1)
    rare_mass = n - known.sum() + UNSEEN * (distinct - rare + 1)
    frequency = np.append(known + UNSEEN, rare_mass) / all_mass
    numbers = spark.sparkContext.broadcast(number)

    def make():
        known = numbers.value

        def encode(texts: list[str | None]) -> list[list]:
            ids, others, times = [], [], []
            for text in texts:
                split = tokens(text)
                ids.append(np.fromiter((known.get(w, rare) for w in split), np.int32, len(split)))
                left = Counter([split[i] for i in np.flatnonzero(ids[-1] == rare)])
                others.append(list(left))
                times.append(list(left.values()))
            return [ids, others, times]
        return encode

    learned, others = (
        map_texts(rows.where(F.col("learned") == flag), make,
                  "words array<int>, rare array<binary>, times array<int>")
        .withColumn("learned", F.lit(flag)) for flag in (True, False))
    encoded = saved(learned.unionByName(others)
                    .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), "encoded")
    model = spark.sparkContext.broadcast(
        _learn(encoded.where("learned").select("part", "words"), frequency, states))
    base = np.log10(frequency)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch["words"].value_lengths(), np.int64)
            ids = np.asarray(batch["words"].flatten(), np.int64)
            text = np.repeat(np.arange(len(lengths)), lengths)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths),
                 pa.array(np.bincount(text, ids != rare, len(lengths)).astype(np.int64)),
                 pa.array(np.bincount(text, base[ids], len(lengths))),
                 pa.array(log_likelihood(ids, lengths, model.value))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = encoded.select("doc_id", "words").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    # What a rare word adds, given that some rare word stands there, is the same for both scores.
    others = (encoded.select("doc_id", F.explode(F.arrays_zip("rare", "times")).alias("r"))
              .select("doc_id", F.col("r.rare").alias("word"), "r.times")
              .join(counted.withColumnRenamed("n", "seen"), "word", "left")
              .groupBy("doc_id")
              .agg(F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                   F.sum(F.col("times") * F.log10((F.coalesce("seen", F.lit(0)) + F.lit(UNSEEN))
                                                  / F.lit(float(rare_mass)))).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(others, "doc_id", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
