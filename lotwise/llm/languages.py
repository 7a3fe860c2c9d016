"""Language identification by cross-parsing texts against labelled text of each language."""

from __future__ import annotations

import math

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.arrow import map_texts

UNDETERMINED = "und"
# Whole labelled texts that each language is learned from: at most this many, and
# no further one once they have this many characters together.
SAMPLE_DOCS = 64
SAMPLE_CHARS = 20_000
# Texts up to this length are picked before longer ones.
SHORT_CHARS = 2_000

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def letters_only(text: str | None) -> str:
    """The words of a text in lower case, with a blank before and after each; '' if it has none."""
    words = _WORD.findall(text.lower()) if text else []
    return f" {' '.join(words)} " if words else ""


def suffix_automaton(text: str) -> dict:
    """Start state of the automaton that reads every substring of ``text``.

    A state is a dict from the next character to the next state.
    """
    states, lengths, links, last = [{}], [0], [-1], 0
    for char in text:
        new, at = len(states), last
        states.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while at >= 0 and char not in states[at]:
            states[at][char] = new
            at = links[at]
        if at >= 0:
            old = states[at][char]
            if lengths[old] != lengths[at] + 1:
                copy = len(states)
                states.append(dict(states[old]))
                lengths.append(lengths[at] + 1)
                links.append(links[old])
                links[old] = copy
                while at >= 0 and states[at].get(char) == old:
                    states[at][char] = copy
                    at = links[at]
                old = copy
            links[new] = old
        last = new
    for state in states:
        for char, to in state.items():
            state[char] = states[to]
    return states[0]


def count_phrases(text: str, start: dict) -> int:
    """Number of longest matches, one after the other, that make up ``text``.

    A character that the automaton never saw is a phrase of its own.
    """
    unseen: dict = {}
    phrases, state = 0, unseen
    for char in text:
        state = state.get(char)
        if state is None:
            phrases += 1
            state = start.get(char, unseen)
    return phrases


class LanguageParser:
    """Languages by the number of phrases that a text takes in each one's labelled text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        # A phrase is a pointer into the sample, so a longer sample makes it dearer.
        self._bits = np.array([math.log2(len(samples[name]) + 2) for name in self.languages])
        self._starts = [suffix_automaton(samples[name]) for name in self.languages]

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """(language, its odds against the others, phrases for each letter)."""
        words = letters_only(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        phrases = np.array([count_phrases(words, start) for start in self._starts])
        bits = phrases * self._bits
        best = int(bits.argmin())
        odds = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
        return self.languages[best], float(odds), float(phrases[best] / (len(words) - words.count(" ")))


def language_samples(labelled: DataFrame, docs_each: int = SAMPLE_DOCS,
                     chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Words of some whole texts of each language in ``labelled`` (doc_id, text, lang).

    Texts are picked by a hash of their ids, short ones first, until a language
    has ``chars`` characters; so what reaches the caller is bounded by the
    number of languages, unless a language has long texts only.
    """
    named = labelled.where("lang is not null and text is not null").select(
        "doc_id", "lang", "text", F.ceil(F.length("text") / SHORT_CHARS).alias("pages"),
        F.xxhash64("doc_id").alias("draw"))
    order = Window.partitionBy("lang").orderBy("pages", "draw", "doc_id")
    picked = (named.drop("text").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= docs_each).select("doc_id").collect())
    samples: dict[str, str] = {}
    rows = named.where(F.col("doc_id").isin([r.doc_id for r in picked])).collect()
    for row in sorted(rows, key=lambda r: (r.pages, r.draw, r.doc_id, r.text)):
        before = samples.get(row.lang, "")
        if len(before) < chars:
            samples[row.lang] = before + letters_only(row.text)
    return {lang: text for lang, text in samples.items() if text}


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each whole text of ``docs``, learned from ``labelled``.

    Each language has a suffix automaton of some labelled texts. The words of a
    text, joined by blanks, are cut into longest matches, which may run across
    words; the language in which this takes the fewest bits (phrases times the
    bits of a pointer into its sample) wins, ties to the first by name.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1, odds against the other
    languages) and ``phrase_rate`` (phrases for each letter: near 1 if no
    language fits). Null texts and texts without a letter are ``und``.
    """
    samples = language_samples(labelled)

    def make():
        parse = LanguageParser(samples)
        return lambda texts: list(zip(*map(parse, texts)))

    return map_texts(docs, make, "lang_pred string, score double, phrase_rate double")
