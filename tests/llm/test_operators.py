"""Every operator against a plain computation, on small rows made up for the tests."""

import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lotwise.llm.components import components
from lotwise.llm.jaccard_join import jaccard_join
from lotwise.llm.languages import count_phrases, identify_languages, suffix_automaton
from lotwise.llm.line_dedup import dedup_lines
from lotwise.llm.mixing import mix_sources, source_targets
from lotwise.llm.near_vectors import near_duplicate_vectors
from lotwise.llm.nearest import nearest_neighbours
from lotwise.llm.quality import sample_like
from lotwise.llm.sentence_pieces import PieceEncoder, encode_and_decode
from lotwise.llm.sharding import place_documents
from lotwise.llm.token_counts import PieceCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
random.seed(4)
WORDS = ["".join(random.choices("abdeilmnorstu", k=random.randint(2, 7))) for _ in range(300)]
SCHEMA = ("doc_id long, text string, lang string, source string, item long, _gone string, "
          "n int")


def sentence(n):
    return " ".join(random.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    base = [sentence(60) for _ in range(12)]
    near = [b.replace(b.split()[30], "changed", 1) for b in base[:5]]
    shared = [f"{sentence(20)}\n{base[0]}\n{sentence(20)}", base[0] + "\n\n" + base[0]]
    return [None, "", "  \n ", "...", "one", "one", "é 中 😀", *base, *near, base[1], base[1], *shared,
            sentence(20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns after ``source`` clash with names that operators use inside."""
    return spark.createDataFrame([(i, t, None, None if i % 5 == 0 else "st"[i % 2], 0, "x", 1)
                                  for i, t in enumerate(texts)], SCHEMA)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def grouped(sets, threshold=0.8):
    """Least member of each item's component, and its number of links."""
    keys = list(sets)
    links = {a: [b for b in keys if a != b and jaccard(sets[a], sets[b]) >= threshold] for a in keys}
    root = {a: a for a in keys}
    for _ in keys:
        root = {a: min([root[a], *(root[b] for b in links[a])]) for a in keys}
    return root, {a: len(links[a]) for a in keys}


def test_greedy_pieces(spark, docs):
    pieces = ["▁a", "▁ab", "▁", "b", "bc", "bcd", "c", "de", "a"]
    counter = PieceCounter(pieces)
    for _ in range(2000):
        word = "".join(random.choices("abcde", k=random.randint(1, 9)))
        left, count = "▁" + word, 0
        while left and count >= 0:
            longest = max((p for p in pieces if left.startswith(p)), key=len, default=None)
            left, count = (left[len(longest):], count + 1) if longest else (left, -1)
        assert counter.count(word) == count, word
    rows = {r.doc_id: r for r in count_tokens(docs, ["▁one", "▁"]).collect()}
    assert len(rows) == docs.count()
    assert (rows[0].n_tokens, rows[4].n_tokens, rows[6].n_unknown) == (0, 1, 3)


def test_pieces_equal_the_library(spark, docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        encoder = PieceEncoder(file.read())
    parts = ["in", "the", " ", "   ", "\n", "é", "😀", "ing", "22", "▁", "=" * 9, " " * 20, "<s>", "\0"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text
    for row in encode_and_decode(docs, MODEL).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_languages_of_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = identify_languages(docs, docs.where("doc_id % 3 != 0")).join(
        docs.where("doc_id % 3 = 0").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark, docs):
    labelled = docs.where("doc_id = 7").withColumn("lang", F.lit("xx"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, labelled).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 4)] == ["und"] * 4 + ["xx"]
    assert {r.lang_pred for r in identify_languages(docs, labelled.limit(0)).collect()} == {"und"}


def test_phrases_are_longest_matches_across_words():
    for _ in range(300):
        sample, text = ("".join(random.choices("ab c", k=random.randint(1, 40))) for _ in "12")
        phrases, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in sample:
                end += 1
            phrases, at = phrases + 1, end
        assert count_phrases(text, suffix_automaton(sample)) == phrases


def test_signs_and_numbers_are_not_letters(spark):
    texts = ["½ ②", "12 _", "\u0301", "हिन्दी", "one two"]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs).collect()}
    assert [found[i] for i in range(5)] == ["und"] * 3 + ["xx"] * 2


def test_documents_alike(spark, docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"\w+", (text or "").lower())
        if words:
            sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))}
    roots, links = grouped(sets)
    rows = jaccard_join(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.class_id == roots.get(row.doc_id, row.doc_id)
        assert row.n_links == links.get(row.doc_id, 0)


def test_like_lines_stay_once(spark, docs, texts):
    lines = {(i, n): line for i, text in enumerate(texts)
             for n, line in enumerate((text or "").split("\n")) if line.strip()}
    roots, _ = grouped({at: {x[j:j + 5] for j in range(max(1, len(x) - 4))} for at, x in lines.items()})
    found = dedup_lines(docs)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["text", "lines_removed"]
    for row in found.collect():
        text = texts[row.doc_id]
        want = None if text is None else "\n".join(
            line for n, line in enumerate(text.split("\n"))
            if roots.get((row.doc_id, n), (row.doc_id, n)) == (row.doc_id, n))
        assert row.text == want


def test_short_lines_with_one_changed_word(spark):
    line = "The car park by the river is open at night for all guests of the hotel"
    docs = spark.createDataFrame([(1, line), (2, line.replace(" at ", " by ")), (3, line[:30])],
                                 "doc_id long, text string")
    assert {r.doc_id: r.lines_removed for r in dedup_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 45), (60, 60)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, 40: 40, 45: 40, 50: 40}


def test_mix_meets_targets(spark):
    rows = [(i, sentence(random.randint(1, 30)), None if i % 7 == 0 else f"s{min(i % 7, 3)}")
            for i in range(2000)] + [(5000, None, "empty"), (5001, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs)
    assert sorted(found.collect()) == sorted(mix_sources(docs.repartition(5)).collect())
    for row in found.groupBy("target", "source_size").agg(
            F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(row.taken - row.target) <= 60 and row.most <= 3


def test_shards(spark, docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = place_documents(many).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {16}
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 200 < len(slots) < 430
    assert {r.doc_id: r.size for r in place_documents(docs).collect()}[0] == 1


@pytest.mark.parametrize("founding", [5, 16])
def test_added_shards_take_documents_only_into_themselves(spark, founding):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before = None
    for shards in range(founding, founding + 3):
        rows = place_documents(docs, shards, founding).collect()
        now = {r.doc_id: r.shard for r in rows}
        assert set(now.values()) == set(range(shards))
        if before:
            assert now == before
        before = {r.doc_id: r.grown_shard for r in rows}
        assert {before[i] for i in now if before[i] != now[i]} == {shards}


def test_good_texts_are_sampled(spark):
    rows = [(i, sentence(30) + (" junk ### junk" * 5 if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    taken = {r.doc_id for r in sample_like(docs, docs.where("doc_id % 4 = 1"), 0.5).collect()}
    assert len(taken) == 200 and sum(i % 4 == 0 for i in taken) < 10


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((600, 16))
    rows[100:160] = rows[100] + rng.standard_normal((60, 16)) * 0.03
    rows[300] = rows[301]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, []]
    table = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)]
                                  + [(1000 + i, r) for i, r in enumerate(odd)],
                                  "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T
    np.fill_diagonal(close, -2)
    return table, close


def test_nearest_vectors(spark, vectors):
    table, close = vectors
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0")).collect()
    best = {(q, int(v)) for q in range(0, 600, 10) for v in np.argsort(-close[q])[:5]}
    assert len(found) == 300 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 285
    assert all(abs(r.score - close[r.query_id, r.vec_id]) < 1e-9 for r in found)
    assert nearest_neighbours(table.where("vec_id >= 1000"), table).count() == 0


def test_near_duplicate_vectors(spark, vectors):
    table, close = vectors
    rows = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(rows) == 605
    assert [rows[i].n_links for i in range(600)] == (close >= 0.95).sum(1).tolist()
    assert rows[159].component_id == 100 and rows[100].kept and not rows[301].kept
    assert rows[1002].kept and rows[1002].n_links == 0


def test_groups_of_copies_link_with_each_other(spark):
    first = np.eye(16)[0]
    second = 0.96 * first + np.sqrt(1 - 0.96 ** 2) * np.eye(16)[1]
    table = spark.createDataFrame([(i, (first, second)[i % 2].tolist()) for i in range(40)],
                                  "vec_id long, embedding array<double>")
    rows = near_duplicate_vectors(table).collect()
    assert {(r.n_links, r.component_id) for r in rows} == {(39, 0)}
    assert [r.vec_id for r in rows if r.kept] == [0]


def test_rare_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((12_000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rng.standard_normal((200, 32))
    aside -= (aside * rows[:200]).sum(1, keepdims=True) * rows[:200]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows[200:400] = 0.951 * rows[:200] + np.sqrt(1 - 0.951 ** 2) * aside
    rows[9_000:] = rows[9_000] + rng.standard_normal((3_000, 32)) * 0.01
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert [i for i in range(200) if found[200 + i].component_id != i] == []
    assert {found[i].n_links for i in range(9_000, 12_000)} == {2_999}


def test_empty_tables(spark, docs, vectors):
    none = docs.limit(0)
    for made in (count_tokens(none, ["▁"]), encode_and_decode(none, MODEL), jaccard_join(none),
                 dedup_lines(none), mix_sources(none), place_documents(none),
                 sample_like(none, none, 0.5), near_duplicate_vectors(vectors[0].limit(0)),
                 nearest_neighbours(vectors[0].limit(0), vectors[0])):
        assert made.count() == 0


def plain_targets(sizes):
    """Targets by pouring words into the sources by weight until three times each one's size."""
    weights = {k: i % 3 + 1 for i, k in enumerate(sorted(sizes))}
    left, open_, targets = Fraction(sum(sizes.values())), set(sizes), {}
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > 3 * sizes[k]}
        if not full:
            return targets | {k: float(unit * weights[k]) for k in open_}
        targets |= {k: 3.0 * sizes[k] for k in full}
        left -= sum(3 * sizes[k] for k in full)
        open_ -= full
    return targets


def test_targets_of_small_and_tied_sources(spark):
    rng = random.Random(8)
    tables = [[1, 2], [2, 4, 1], [1], [0, 5], [0, 0], *[[rng.randint(0, 6) for _ in range(rng.randint(1, 7))]
                                                  for _ in range(25)]]
    for sizes in tables:
        sizes = dict(enumerate(sizes))
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source_key int, source_size long"))
        assert {r.source_key: r.target for r in found.collect()} == pytest.approx(plain_targets(sizes))


def test_vectors_of_two_lengths_are_two_spaces(spark):
    rng = np.random.default_rng(4)
    rows = [rng.standard_normal(n).tolist() for n in [8] * 30 + [3] * 4]
    rows += [rows[0], rows[31]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    linked = {r.vec_id: r for r in near_duplicate_vectors(table, threshold=0.999).collect()}
    assert len(linked) == 36
    assert (linked[34].component_id, linked[34].n_links, linked[35].component_id) == (0, 1, 31)
    found = nearest_neighbours(table, table.where("vec_id in (0, 31)")).where("rank = 1").collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 34), (31, 35)}
    assert nearest_neighbours(table, table.where("vec_id = 31")).count() == 4
