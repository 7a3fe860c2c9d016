"""Encoding and decoding texts with a merge-type SentencePiece model."""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from lotwise.llm.arrow import map_texts

SPACE = "▁"  # stands for a blank in the model's pieces
NONE = float("-inf")  # score of what is no piece

_AFTER_WORD = re.compile(r"(?<=[^ ]) ")


class PieceEncoder:
    """Splits text into the pieces that merging by score would give, without merging the text.

    A row of pieces is what merging gives exactly if each two neighbours stay
    as they are when their joint text is merged. So the encoder takes the
    longest piece at each position (Aho-Corasick), checks it against the piece
    before it by re-merging just these two, falls back to shorter pieces, and
    steps back over positions from which no row of pieces is left. Such
    positions are marked so that none is tried twice.
    """

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._byte = [b""] * 256
        self._score, ids = {}, {}
        for i in range(pieces.get_piece_size()):
            packed, piece = np.uint32(i).astype("<u4").tobytes(), pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self._byte[int(piece[3:5], 16)] = packed
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                self._score[piece] = pieces.get_score(i)
                ids[piece] = packed
        if any(SPACE in p.lstrip(SPACE) for p in ids) or not all(self._byte):
            raise ValueError("the model must have byte pieces, and blanks only before a word")
        self.begin, self.end = (np.uint32(i).astype("<u4").tobytes()
                                for i in (pieces.bos_id(), pieces.eos_id()))
        self._longest = ahocorasick.Automaton()
        self._packed = {p: i for p, i in ids.items() if self.merged(p) == [p]}
        for piece in self._packed:
            self._longest.add_word(piece, piece)
        self._longest.make_automaton()
        self._fits = _Fits(self)
        self._shorter_of: dict[str, str | None] = {}
        self._chars = {p for p in self._packed if len(p) == 1}
        self._units = _UnitIds(self)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best neighbours, the first of equals."""
        parts, score = list(text), self._score.get
        scores = [score(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NONE:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NONE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NONE)
        return parts

    def _shorter(self, piece: str) -> str | None:
        """The longest piece that the given one begins with."""
        if piece not in self._shorter_of:
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self._shorter_of[piece] = next((p for p in starts if p in self._packed), None)
        return self._shorter_of[piece]

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all pieces."""
        taken = [piece for _, piece in self._longest.iter_long(text)]
        fits = list(map(self._fits.__getitem__, zip(taken, taken[1:])))
        if all(fits):
            return taken
        first = fits.index(False) + 1
        piece, taken = taken[first], taken[:first]
        at, failed = sum(map(len, taken)), bytearray(len(text) + 1)
        while True:
            end = at + len(piece)
            if not failed[end] and (not taken or self._fits[taken[-1], piece]):
                taken.append(piece)
                if end == len(text):
                    return taken
                at, piece = end, next(self._longest.iter_long(text, end))[1]
                continue
            shorter = self._shorter(piece)
            if shorter is None:
                failed[at] = 1
                piece = taken.pop()
                at -= len(piece)
            else:
                piece = shorter

    def ids_of(self, text: str) -> bytes:
        """Packed ids of a part of a text; characters without a piece become bytes."""
        if self._chars.issuperset(text):
            return b"".join([self._packed[p] for p in self._pieces(text)])
        out, start = [], 0
        for at, char in enumerate(text):
            if char not in self._chars:
                if start < at:
                    out.append(self.ids_of(text[start:at]))
                out += [self._byte[b] for b in char.encode()]
                start = at + 1
        if start < len(text):
            out.append(self.ids_of(text[start:]))
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        if not text:
            return self.begin + self.end
        # Merging never joins a word with the blank after it. So blanks before a word stay with it,
        # and the text falls into parts that repeat and are encoded once.
        text = text.replace(SPACE, " ")
        parts = _AFTER_WORD.split(text) if "  " in text or text[0] == " " else text.split(" ")
        return b"".join([self.begin, *map(self._units.__getitem__, parts), self.end])


class _Fits(dict):
    """Whether merging leaves two neighbouring pieces as they are."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= 200_000:
            self.clear()
        fit = self[pair] = self._encoder.merged("".join(pair)) == [*pair]
        return fit


class _UnitIds(dict):
    """Packed ids of a blank and the given text; forgets everything when it grows too large."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, text: str) -> bytes:
        ids = self._encoder.ids_of(SPACE + text.replace(" ", SPACE))
        if len(text) <= 64:
            if len(self) >= 250_000:
                self.clear()
            self[text] = ids
        return ids


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of each whole text, and the text that they decode to.

    ``docs`` has ``doc_id`` and ``text``; null counts as empty; other columns
    are ignored. Returns ``doc_id``, ``ids`` (binary: little-endian unsigned
    32-bit integers, begin and end ids included) and ``decoded``. The model
    file is read where this is called; its bytes travel with the task.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def make():
        encoder = PieceEncoder(model)
        decode = sentencepiece.SentencePieceProcessor(model_proto=model).decode

        def both(texts: list[str | None]) -> list[list]:
            ids = [encoder.encode(text or "") for text in texts]
            return [ids, [decode(np.frombuffer(x, "<u4").tolist()) for x in ids]]

        return both

    return map_texts(docs, make, "ids binary, decoded string")
