"""Repeated phrases, aligned tokens and text likelihoods against plain computations.

All texts are made up for the tests.
"""

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotwise.llm import hidden_markov, periodic_runs
from lotwise.llm.hidden_markov import Model, expected_counts, log_likelihood, score_texts
from lotwise.llm.periodic_runs import collapse_runs, find_runs
from lotwise.llm.token_alignment import align_tokens, common_ends

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, words string, n long, part int, a string, rare string"


def table(spark, texts):
    """Columns after ``text`` clash with names that the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(1, 9))) for _ in range(80)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    phrase = prose(7)
    return [None, "", " \n\t ", "one", "The END", "a b " * 9, " ".join([phrase] * 5), phrase,
            "x x x x x", "x x x x x x", f"{prose(30)}\n{' '.join([phrase] * 4)} {prose(9)}",
            "naïve ½ 中文 \U0001f600 　 wide blank", "a▁b is lossy", "<s> <|endoftext|>",
            "  two  blanks  ", "a" * 3000, "ab" * 700 + "c", *[prose(40) for _ in range(20)],
            prose(40), prose(9000), prose(40)]


def plain_runs(words):
    runs = set()
    for q in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[q:])]
        at = 0
        for same, group in itertools.groupby(equal):
            n = len(list(group))
            if same and n + q >= max(6, 4 * q) and not any(
                    start <= at and at + n + q <= start + length for start, length, _ in runs):
                runs.add((at, n + q, q))
            at += n
    return sorted(runs)


@pytest.mark.parametrize("block", [4, periodic_runs.LONGEST_BLOCK])
def test_runs_equal_those_of_a_plain_search(monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "LONGEST_BLOCK", block)
    rng = random.Random(block)
    for _ in range(40):
        texts = []
        for _ in range(rng.randint(1, 5)):
            letters = rng.randint(1, 4)
            text = [rng.randrange(letters) for _ in range(rng.choice([0, 3, 6, 40]))]
            phrase = [rng.randrange(letters + 1) for _ in range(rng.choice([1, 2, 5, 13]))]
            texts.append(text + phrase * rng.randint(0, 7) + text[:3])
        flat = np.array([w for t in texts for w in t], np.int64)
        ends = list(itertools.accumulate(map(len, texts)))
        expected = [(a + end - len(t), n, q) for t, end in zip(texts, ends) for a, n, q in plain_runs(t)]
        assert find_runs(flat, np.array(list(map(len, texts)))) == sorted(expected)


def test_collapsed_texts_keep_each_phrase_once(spark, texts):
    rows = {r.doc_id: r for r in collapse_runs(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else []
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].n_words == len(words)
        assert rows[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_documents(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    assert collapse_runs(none).count() == 0
    assert align_tokens(none, BYTE_LEVEL, PIECES).count() == 0
    assert score_texts(none, F.lit(True)).count() == 0


def test_common_ends_do_not_depend_on_the_pieces():
    rng = np.random.default_rng(2)
    for size in (0, 1, 5, 400):
        a, b = (np.unique(rng.integers(0, 3 * size + 1, size)) for _ in range(2))
        for piece in (1, 3, 64):
            i, j = common_ends(a, b, piece)
            assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def plain_groups(text, byte_level, pieces):
    """Groups of (first ids, second ids), found by joining token bytes one by one."""
    if not text:
        return []
    letters = {}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for byte in range(256):
        letters[chr(byte if byte in shown else 256 + len([b for b in range(byte) if b not in shown]))] = byte
    a = [(i, len(byte_level.id_to_token(i))) for i in
         byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i)
                  else piece.replace("▁", " ").encode()))
    joined = bytes(letters[c] for i, _ in a for c in byte_level.id_to_token(i))
    if not joined == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    ends_a = list(itertools.accumulate(n for _, n in a))
    ends_b = list(itertools.accumulate(len(x) for _, x in b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(([x for x, _ in a[i:k]], [x for x, _ in b[j:m]]))
        i, j = k, m
    return groups


@pytest.mark.parametrize("broadcast", [1_000_000, 40, 0])
def test_alignment_equals_a_plain_one(spark, texts, monkeypatch, broadcast):
    monkeypatch.setattr("lotwise.llm.token_alignment.BROADCAST_ROWS", broadcast)
    byte_level, pieces = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    texts = texts[:37]
    groups = [plain_groups(t, byte_level, pieces) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    rows = {r.doc_id: r for r in align_tokens(table(spark, texts), BYTE_LEVEL, PIECES).collect()}
    assert len(rows) == len(texts)
    for i, (found, own) in enumerate(zip(groups, links)):
        assert rows[i].groups == ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in found)
        assert tuple(rows[i])[1:7] == (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), own.total(),
            sum(n for pair, n in own.items() if docs[pair] == most[pair[0]]),
            sum(n * docs[pair] for pair, n in own.items()))


def all_paths(words, model):
    """Probability of a sequence, and expected counts, by going through every path of states."""
    states, vocabulary = model.emitted.shape
    total, counts = 0.0, np.zeros((1 + states + vocabulary, states))
    for path in itertools.product(range(states), repeat=len(words)):
        p = model.start[path[0]] * math.prod(model.onward[a, b] for a, b in zip(path, path[1:]))
        p *= math.prod(model.emitted[s, w] for s, w in zip(path, words))
        total += p
        counts[0, path[0]] += p
        for a, b in zip(path, path[1:]):
            counts[1 + a, b] += p
        for s, w in zip(path, words):
            counts[1 + states + w, s] += p
    return total, counts / total


def test_forward_and_backward_recursions_equal_all_paths():
    rng = np.random.default_rng(3)
    start, onward, emitted = (rng.dirichlet(np.ones(n), m) for n, m in ((3, 1), (3, 3), (5, 3)))
    model = Model(start[0], onward, emitted)
    texts = [rng.integers(0, 5, n) for n in (1, 6, 3, 6)]
    lengths = np.array(list(map(len, texts)))
    plain = [all_paths(t, model) for t in texts]
    assert np.allclose(log_likelihood(np.concatenate(texts), lengths, model),
                       [math.log10(p) for p, _ in plain])
    assert np.allclose(expected_counts(np.concatenate(texts), lengths, model),
                       sum(c for _, c in plain), atol=1e-4)


@pytest.mark.parametrize("words", [50_000, 30])
def test_base_score_equals_the_formula(spark, texts, words):
    learned = F.col("doc_id") % 3 != 0
    rows = {r.doc_id: r for r in score_texts(table(spark, texts), learned, states=3, words=words)
            .collect()}
    split = [hidden_markov.tokens(t) for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 3 for w in t)
    n = counts.total()
    assert len(rows) == len(texts)
    for i, own in enumerate(split):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            len(own), sum(w in counts for w in own), n)
        assert rows[i].base_score == pytest.approx(sum(
            math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own), rel=1e-9)
        assert -math.inf < rows[i].score < 0


def test_states_predict_unseen_texts_better_than_frequencies(spark):
    """Two made-up languages; a model of states learns which words go together."""
    rng = random.Random(9)
    tongues = [["".join(rng.choices(letters, k=4)) for _ in range(40)] for letters in ("abcde", "vwxyz")]
    docs = table(spark, [" ".join(rng.choices(tongues[i % 2], k=30)) for i in range(400)])
    held_out = score_texts(docs, F.col("doc_id") % 5 != 0, states=4).where("doc_id % 5 = 0")
    gain = held_out.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.2


def test_nothing_to_learn_from(spark):
    assert {r.score for r in score_texts(table(spark, ["a b", None]), F.lit(False)).collect()} == {0.0}
