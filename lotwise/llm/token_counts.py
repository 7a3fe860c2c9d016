"""Greedy word-piece token counts by one pass of an automaton over each word."""

from __future__ import annotations

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from lotwise.llm.arrow import map_texts

START = "▁"  # opens the pieces that begin a word


class PieceCounter(dict):
    """Number of longest-match pieces of a word; -1 if no row of pieces makes it up.

    The pieces form a trie. Where a word leaves the trie, the pieces read so far
    are settled at once: each state knows how many pieces come off its text
    (``popped``) and the state of what is left (``failure``). So each character
    is read once and no piece is cut out. Counts of words are kept until they
    become too many.
    """

    def __init__(self, pieces: list[str]):
        super().__init__()
        self._next: list[dict[str, int]] = [{}]
        whole = set()
        for piece in pieces:
            state = 0
            for char in piece:
                state = self._next[state].setdefault(char, len(self._next))
                if state == len(self._next):
                    self._next.append({})
            whole.add(state)
        self._failure: list[int | None] = [None] * len(self._next)
        self._popped = [0] * len(self._next)
        level = [0]
        while level:
            for state in level:
                for char, child in self._next[state].items():
                    if child in whole:
                        self._failure[child], self._popped[child] = 0, 1
                    else:
                        popped, left = self._popped[state], self._failure[state]
                        while left is not None and char not in self._next[left]:
                            popped, left = popped + self._popped[left], self._failure[left]
                        if left is not None:
                            self._failure[child] = self._next[left][char]
                            self._popped[child] = popped
            level = [child for state in level for child in self._next[state].values()]

    def count(self, word: str) -> int:
        state, pieces = 0, 0
        for char in START + word:
            while char not in self._next[state]:
                pieces, state = pieces + self._popped[state], self._failure[state]
                if state is None:
                    return -1
            state = self._next[state][char]
        while state:
            pieces, state = pieces + self._popped[state], self._failure[state]
        return -1 if state is None else pieces

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(word) <= 64:
            if len(self) >= 250_000:
                self.clear()
            self[word] = count
        return count


def model_pieces(model_path: str) -> list[str]:
    """The text pieces of a SentencePiece model, those that begin a word opened by ``▁``."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """Longest-match word-piece counts of each whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_words`` (separated by white space), ``n_tokens`` and
    ``n_unknown``: words that the pieces cannot make up, one token each. Null
    and empty texts have zeros.
    """

    def make():
        counter = PieceCounter(pieces)

        def count(texts: list[str | None]) -> list[list[int]]:
            found = []
            for text in texts:
                words = text.split() if text else []
                counts = np.fromiter(map(counter.__getitem__, words), np.int64, len(words))
                found.append((len(words), int(np.abs(counts).sum()), int((counts < 0).sum())))
            return list(zip(*found))

        return count

    return map_texts(docs, make, "n_words long, n_tokens long, n_unknown long")
