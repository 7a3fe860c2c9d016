"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrow import map_texts
from lotwise.llm.common import BROADCAST_ROWS, at_most, saved

# Merged token ends in one piece of the merge path.
PIECE = 64
# Groups of more links than this are reduced to distinct ids before they are paired.
LARGE_GROUP = 1_000
# Units of text whose tokens a worker remembers.
REMEMBERED = 500_000

# How the byte-level tokenizer divides a text before it merges bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A blank between two characters that aren't white space; neither tokenizer's tokens cross it.
_BREAK = re.compile(r" (?<=\S )(?=\S)")


def _byte_letters() -> dict[str, int]:
    """Byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters are themselves; the other bytes follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """Ids and byte lengths of both tokenizers' tokens, remembered for each unit of text.

    The byte-level tokenizer's file gives the vocabulary; its ids rise in the
    order of merges, so they serve as ranks for the faster ``tiktoken``.
    """

    def __init__(self, byte_model: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_model, encoding="utf-8") as file:
            model = json.load(file)
        letters, special = _byte_letters(), {t["id"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if i not in special}
        self.byte_level = Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks,
                                   special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.vocab_size())))]
        self.lengths = [np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.whole = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int64)] * 2
        self.ends = [np.zeros(1, np.int64)] * 2

    def _learn(self, units: list[str]) -> None:
        """Encode units, many in one text where no white space at their ends can interfere."""
        plain = [u for u in units if not (u[0].isspace() or u[-1].isspace() or "▁" in u)]
        self._add([plain[i:i + 64] for i in range(0, len(plain), 64)])
        self._add([[u] for u in set(units).difference(plain)])

    def _add(self, groups: list[list[str]]) -> None:
        texts = [" ".join(group) for group in groups]
        found = (list(map(self.byte_level.encode_ordinary, [" " + text for text in texts])),
                 self.pieces.encode(texts, num_threads=1))
        whole = [b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in b])
                 == b" " + text.encode() for text, a, b in zip(texts, *found)]
        apart = [[u] for group, ok in zip(groups, whole) if not ok and len(group) > 1 for u in group]
        kept = [i for i, group in enumerate(groups) if whole[i] or len(group) == 1]
        units = [u for i in kept for u in groups[i]]
        self.numbers.update(zip(units, range(len(self.numbers), len(self.numbers) + len(units))))
        self.whole = np.append(self.whole, np.array([whole[i] for i in kept for _ in groups[i]], bool))
        ends = np.cumsum(np.array([len(u.encode()) + 1 if whole[i] else 0
                                   for i in kept for u in groups[i]], np.int64))
        for side, all_ids in enumerate(found):
            ids = np.fromiter(chain.from_iterable(all_ids[i] for i in kept if whole[i]), np.int64)
            last = np.searchsorted(np.cumsum(self.lengths[side][ids]), ends, "right")
            self.ends[side] = np.append(self.ends[side], last + len(self.ids[side]))
            self.ids[side] = np.append(self.ids[side], ids)
        if apart:
            self._add(apart)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts' tokens in a row, and how many each text has, for both tokenizers.

        Texts that either tokenizer can't give back byte by byte have none.
        """
        if len(self.numbers) > REMEMBERED:
            self.forget()
        split = [_BREAK.split(text) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.numbers)
        if new:
            self._learn(list(new))
        units = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, split)))
        broken = np.zeros(len(texts), bool)
        broken[text[~self.whole[units]]] = True
        units, text = units[~broken[text]], text[~broken[text]]
        ids, counts = [], []
        for side in (0, 1):
            first, sizes = self.ends[side][units], np.diff(self.ends[side])[units]
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            ids.append(self.ids[side][at])
            counts.append(np.bincount(text, sizes, len(texts)).astype(np.int64))
        return ids, counts


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) at which two ascending lists hold the same value.

    Merging the lists is a path through a grid, one step for each value. Binary
    searches along diagonals find where the path has made ``piece``, twice
    ``piece`` and so on steps; from there on all pieces are merged at once,
    each by its own steps.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    last = np.iinfo(np.int64).max
    a = np.concatenate([a, np.full(piece + 1, last)])
    b = np.concatenate([b, np.full(piece + 1, last - 1)])
    i, j = low, diagonal - low
    places, met = np.empty((piece, len(i)), np.int64), np.empty((piece, len(i)), bool)
    for step in range(piece):
        left, right = a[i], b[j]
        places[step], met[step] = i, left == right
        first = left <= right
        i = i + first
        j = j + ~first
    i = places.T[met.T]
    return i, (diagonal[:, None] + np.arange(piece))[met.T] - i


class Alignment:
    """Groups of some texts' tokens, and the links within them.

    A group runs from one place where tokens of both sides end to the next,
    whichever pieces of the merge these places were found in.
    """

    def __init__(self, tokens: Tokens, texts: list[str | None]):
        (self.a, self.b), (self.n_a, self.n_b) = tokens.encode(texts)
        i, j = common_ends(np.cumsum(tokens.lengths[0][self.a]),
                           np.cumsum(tokens.lengths[1][self.b]))
        self.ends_a, self.ends_b = i + 1, j + 1
        self.in_a, self.in_b = np.diff(self.ends_a, prepend=0), np.diff(self.ends_b, prepend=0)
        self.text = np.searchsorted(np.cumsum(self.n_a), self.ends_a)
        self.n_groups = np.bincount(self.text, minlength=len(texts))
        self.n_links = np.bincount(self.text, self.in_a * self.in_b, len(texts)).astype(np.int64)

    def pairs(self) -> tuple[np.ndarray, ...]:
        """(text, a, b, links) for the distinct linked pairs of ids of each text."""
        large = self.in_a * self.in_b > LARGE_GROUP
        group = np.repeat(np.arange(len(self.in_a)), self.in_a)
        wide = np.where(large, 0, self.in_b)[group]
        at_b = (np.repeat((self.ends_b - self.in_b)[group] - np.cumsum(wide) + wide, wide)
                + np.arange(wide.sum()))
        keys, links = np.unique((self.text[np.repeat(group, wide)] << 40)
                                + (np.repeat(self.a, wide) << 20) + self.b[at_b],
                                return_counts=True)
        if large.any():
            more, times = [keys], [links]
            for g in np.flatnonzero(large):
                (a, n), (b, m) = (np.unique(ids[end - size:end], return_counts=True)
                                  for ids, end, size in ((self.a, self.ends_a[g], self.in_a[g]),
                                                         (self.b, self.ends_b[g], self.in_b[g])))
                more.append(((self.text[g] << 40) + (a[:, None] << 20) + b).ravel())
                times.append((n[:, None] * m).ravel())
            keys, at = np.unique(np.concatenate(more), return_inverse=True)
            links = np.bincount(at, np.concatenate(times)).astype(np.int64)
        return keys >> 40, keys >> 20 & 0xFFFFF, keys & 0xFFFFF, links

    def written(self, names: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` comes from ``_names``."""
        last_a, last_b = np.zeros(len(self.a), int), np.zeros(len(self.b), int)
        last_a[self.ends_a - 1] = last_b[self.ends_b - 1] = 1
        signs = np.empty(len(self.a) + len(self.b), np.int64)
        signs[np.arange(len(self.a)) + np.repeat(self.ends_b - self.in_b, self.in_a)] = (
            3 * self.a + last_a)
        signs[np.arange(len(self.b)) + np.repeat(self.ends_a, self.in_b)] = 3 * self.b + 2 * last_b
        ends = np.cumsum(self.n_a + self.n_b)
        return [names[signs[end - n:end]].tobytes().translate(None, b"\0")[:-1].decode()
                for end, n in zip(ends, self.n_a + self.n_b)]


def _names(tokens: Tokens) -> np.ndarray:
    """Decimal ids, each followed by a comma, a bar or a semicolon."""
    most = max(len(tokens.bytes_a), len(tokens.bytes_b))
    return np.array([f"{i}{sign}".encode() for i in range(most) for sign in ",|;"])


@lru_cache(1)
def _tokens(byte_model: str, piece_model: str) -> Tokens:
    """Kept by the worker, whose tasks read much the same words."""
    return Tokens(byte_model, piece_model)


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str,
                 keep: dict[str, Column] | None = None) -> DataFrame:
    """Align a byte-level tokenizer's tokens with a SentencePiece model's in every text.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Both tokenizers encode a blank and the text, without special tokens. Places
    where tokens of both end cut a text into groups, and each token of a group
    is linked to all of the other side in it. Returns

    * ``doc_id``, ``n_a``, ``n_b``: tokens of the first and the second side,
    * ``n_groups``, ``n_links``,
    * ``n_best``: links of a pair of ids that no other pair of the same first id
      exceeds in documents,
    * ``count_sum``: over all links, the documents that hold their pair,
    * ``groups``: ids as ``a1,a2|b1;a3|b2,b3``; or, since this is longer than
      the text, the columns that ``keep`` makes of it.

    Null and empty texts, and those that a tokenizer can't give back byte by
    byte, have no tokens: all numbers are 0 and ``groups`` is empty.

    Pairs of many documents are broadcast; the rest, of few documents each, are
    joined by a shuffle in which no pair can crowd a task.
    """

    def make():
        tokens = _tokens(byte_model, piece_model)
        names = _names(tokens)

        def align(texts):
            aligned = Alignment(tokens, texts)
            text, *pairs = aligned.pairs()
            cuts = np.searchsorted(text, np.arange(1, len(texts)))
            return [aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links,
                    aligned.written(names), *(np.split(column, cuts) for column in pairs)]
        return align

    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    kept = keep or {"groups": F.col("groups")}
    aligned = saved(
        map_texts(docs, make, ", ".join(f"{c} long" for c in numbers)
                  + ", groups string, a array<int>, b array<int>, n array<int>")
        .select("doc_id", *numbers, *[c.alias(f"kept_{name}") for name, c in kept.items()],
                "a", "b", "n"), "aligned")
    links = (aligned.select("doc_id", F.explode(F.arrays_zip("a", "b", "n")).alias("link"))
             .select("doc_id", "link.*"))
    counted = saved(links.groupBy("a", "b").agg(F.count("*").alias("docs")), "pairs")
    # One row for each id of the first vocabulary.
    most = F.broadcast(counted.groupBy("a").agg(F.max("docs").alias("most")))
    pairs = saved(counted.join(most, "a")
                  .select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")), "pairs")
    is_common = at_most(pairs, "docs", BROADCAST_ROWS)
    common, rare = F.broadcast(pairs.where(is_common)), pairs.where(~is_common)
    scored = (links.join(common, ["a", "b"])
              .unionByName(links.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
              .groupBy("doc_id")
              .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("n") * F.col("docs")).alias("count_sum")))
    return aligned.join(scored, "doc_id", "left").select(
        "doc_id", *numbers, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        *[F.col(f"kept_{name}").alias(name) for name in kept])
