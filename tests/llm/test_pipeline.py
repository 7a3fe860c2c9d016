"""Each stage of the corpus pipeline, and all of them in a row, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_before int"


def prose(rng, letters, words):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of two invented languages, then those that a stage should change or remove."""
    rng = random.Random(8)
    texts = [prose(rng, "abdeilnorst" if i % 2 else "kouwymzaehg", 80) for i in range(40)]
    texts += [None, "12 ... 34", prose(rng, "αβγδεζηθικλ", 60),
              texts[0].replace(texts[0].split()[40], "waz", 1),
              texts[1] + "\n" + prose(rng, "abdeilnorst", 40)]
    rows = [(i, t, ("aa", "bb")[i % 2] if i < 30 else None, "st"[i % 3 == 0], len(t or ""), 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_other_languages_go(spark, docs):
    kept = pipeline.in_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {
        i: "aa" if i in (*range(0, 40, 2), 43) else "bb" for i in range(45) if i not in (40, 41, 42)}


def test_repeated_lines_go(spark, docs):
    before = {r.doc_id: r for r in docs.collect()}
    kept = {r.doc_id: r for r in pipeline.without_repeated_lines(spark, docs, "").collect()}
    # The near copy of the first text is one repeated line.
    assert set(before) - set(kept) == {43}
    assert kept[44].text.strip() == before[44].text.split("\n")[1]
    assert kept[44].n_chars == len(kept[44].text)
    assert all(kept[i].text == before[i].text for i in kept if i != 44)


def test_one_of_each_near_copy_stays(spark, docs):
    kept = pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & {0, 43}) == 1 and set(range(1, 40)) <= ids


def test_mix_takes_whole_documents(spark, docs):
    mixed = pipeline.mixed_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs.unionAll(docs).unionAll(docs)).isEmpty()


def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = pipeline.run(spark, str(tmp_path)).collect()
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r.doc_id: r.text for r in docs.where(F.col("doc_id") < 40).collect()}
    assert {r.doc_id for r in rows}.isdisjoint({40, 41, 42, 43})
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.n_tokens
        if row.doc_id in texts:
            assert library.decode(ids) == texts[row.doc_id]
