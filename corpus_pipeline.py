"""Makes raw documents into token ids: languages, repeated lines, near copies, mix, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import as_small_side, saved
from lotwise.llm.jaccard_join import one_of_each
from lotwise.llm.jobs import model_path
from lotwise.llm.languages import UNDETERMINED, identify_languages
from lotwise.llm.line_dedup import dedup_lines
from lotwise.llm.mixing import mixed_documents
from lotwise.llm.sentence_pieces import encode_and_decode

# Phrases for each letter above which a text is in none of the learned languages.
FOREIGN = 0.7


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that occur as labels, with this language as ``lang``.

    Texts that are null, have no letter or fit no learned language go.
    """
    found = saved(identify_languages(docs, docs), "languages").where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("phrase_rate") <= FOREIGN))
    return (docs.drop("lang")
            .join(as_small_side(found.select("doc_id", F.col("lang_pred").alias("lang"))), "doc_id")
            .select(docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each line only where it, or one like it, first occurs; documents left empty go."""
    left = dedup_lines(docs).where("lines_removed = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return one_of_each(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight; it may take a document up to three times or not at all."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, little-endian unsigned 32-bit integers, and their number."""
    return encode_and_decode(docs, model_path()).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language", in_known_language),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_by_source),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
