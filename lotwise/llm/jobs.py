"""Ready-made jobs on the tables of a folder: each takes (spark, path) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.hidden_markov import score_texts
from lotwise.llm.jaccard_join import jaccard_join
from lotwise.llm.languages import identify_languages
from lotwise.llm.line_dedup import dedup_lines
from lotwise.llm.mixing import mix_sources
from lotwise.llm.near_vectors import near_duplicate_vectors
from lotwise.llm.nearest import nearest_neighbours
from lotwise.llm.quality import sample_like
from lotwise.llm.sentence_pieces import encode_and_decode
from lotwise.llm.sharding import SHARDS, place_documents
from lotwise.llm.token_alignment import align_tokens
from lotwise.llm.token_counts import count_tokens, model_pieces

MODEL = "piece_bpe_32k.model"
BYTE_LEVEL = "byte_bpe_50k.json"


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def token_counts(spark, path):
    """Words and greedy word-piece tokens of every document."""
    return count_tokens(_table(spark, path, "documents"), model_pieces(model_path()))


def sentence_piece_round_trip(spark, path):
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    coded = encode_and_decode(_table(spark, path, "documents"), model_path())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark, path):
    """Language of every document, learned from two thirds of the labelled ones.

    The other third, picked by a checksum of the id, is held out to measure accuracy.
    """
    docs = _table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrase_rate")


def nearest_vectors(spark, path):
    """The five nearest vectors of every fiftieth one."""
    embeddings = _table(spark, path, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))


def near_duplicate_documents(spark, path):
    """Class of near copies and number of links of every document."""
    return jaccard_join(_table(spark, path, "documents"))


def good_document_sample(spark, path):
    """Documents sampled by likeness to those labelled good and not toxic.

    The sample is as large a share of all documents as these are of the labelled ones.
    """
    labels = _table(spark, path, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 0.0
    return sample_like(_table(spark, path, "documents"), labels.where(good), share)


def documents_without_repeated_lines(spark, path):
    """Every document with each line kept only where it, or one like it, first occurs."""
    return dedup_lines(_table(spark, path, "documents").select("doc_id", "text"))


def source_mix(spark, path):
    """Words that a mix of all sources by weight takes from every document."""
    return mix_sources(_table(spark, path, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark, path):
    """Shard and slot of every document, and its shard if there were one more."""
    return place_documents(_table(spark, path, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_embeddings(spark, path):
    """Links and component of near copies of every vector."""
    return near_duplicate_vectors(_table(spark, path, "embeddings"))


def aligned_tokens(spark, path):
    """Tokens of two tokenizers aligned in every document, and how common their links are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(_table(spark, path, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL), model_path(),
                        keep={"groups_sha256": digest})


def text_likelihoods(spark, path):
    """Likelihood of every document under a model of nine tenths of them.

    The other tenth, picked by a checksum of the id, is held out.
    """
    docs = _table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
