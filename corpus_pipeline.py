"""Turn a table of documents into a training corpus of token ids.

The stages keep documents in a known language, keep one document of each group
of near copies, mix the sources to their target weights, and encode the texts.
Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns tokens. Between stages the documents are
written as Parquet to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, language_id, ngram_join, source_mix
from tidemark.llm.stored import stored

# Below this mean probability a text is of no language that was learnt.
LEAST_LANGUAGE_SCORE = 0.3
# Words whose ids a worker keeps: few, as workers still hold memory from the stages before.
KEPT_WORDS = 200_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that resemble no learnt language."""
    model = language_id.learn_languages(docs)
    # The struct's fields are read after the filter, so the network runs once.
    found = language_id.language_of(spark, F.col("text"), model)
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each component of similar ones; texts without words all stay."""
    found = ngram_join.similar_documents(docs)
    dropped = found.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share."""
    return source_mix.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    ids = byte_bpe.encode_text(spark, F.col("text"), byte_bpe.default_ranks_path(), KEPT_WORDS)
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
