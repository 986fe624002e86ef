"""A stored index of text vectors: encode, keep up to date, search.

An index row is a chunk of a knowledge-base file with its vector and a digest
of the whole file, which tells whether the file has changed since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidemark.operators.nearest import nearest
from tidemark.operators.retrieval import chunk_documents, tokens

# Positions of the default encoder's vectors.
DEFAULT_WIDTH = 384
# Texts whose vectors are held at a time.
ENCODED_ROWS = 500

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


def encode_texts(df: DataFrame, text_col: str, encoder: Encoder | None = None, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``vector`` to ``df``: a unit vector of each text, or NULL where it has no terms.

    ``encoder`` takes a list of texts, such as a sentence-embedding model does.
    By default each term counts at the position that its MD5 names.
    """
    terms = tokens(text_col)
    if encoder is None:
        places = F.transform(terms, lambda t: (F.conv(F.substring(F.md5(t.cast("binary")), 1, 8), 16, 10).cast("bigint") % width).cast("int"))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, ENCODED_ROWS):
                    some = batch.slice(at, ENCODED_ROWS)
                    vectors = _count_vectors(some["vector"], width)
                    yield pa.RecordBatch.from_arrays([*some.columns[:-1], vectors], names=some.schema.names)

        schema = StructType([*df.schema.fields, StructField("vector", ArrayType(DoubleType()))])
        return df.select("*", places.alias("vector")).mapInArrow(count, schema)

    @F.pandas_udf("array<double>")
    def encode_by_caller(column: pd.Series) -> pd.Series:
        found = iter(encoder(column.dropna().tolist()))
        return pd.Series([None if text is None else _unit(np.asarray(next(found), np.float64)) for text in column])

    return df.withColumn("vector", encode_by_caller(F.when(F.size(terms) > 0, F.col(text_col))))


def _count_vectors(places: pa.ListArray, width: int) -> pa.ListArray:
    """A unit vector for each row, of how often it names each place; NULL for rows that name none."""
    named = pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False)
    at = np.repeat(np.arange(len(named)), named) * width + pc.list_flatten(places).to_numpy(zero_copy_only=False)
    vectors = np.bincount(at, minlength=len(named) * width).reshape(-1, width).astype(np.float64)
    vectors = vectors[named > 0]
    vectors /= np.sqrt((vectors * vectors).sum(1, keepdims=True))
    ends = np.concatenate([[0], np.cumsum(named > 0)]) * width
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(vectors.ravel()), mask=pa.array(named == 0))


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1.0)


def file_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("file_digest")


def build_index(docs: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """``source, chunk, text, file_digest, vector`` of every chunk with terms, for accepted files (source, text)."""
    chunks = encode_texts(chunk_documents(docs), "text", encoder)
    return chunks.join(docs.select("source", file_digest()), "source").where("vector is not null").select(
        "source", "chunk", "text", "file_digest", "vector"
    )


def update_index(index: DataFrame, docs: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """The index brought up to date with ``docs``: its rows and ``is_new``, true for those encoded now.

    Rows of unchanged files are kept as they are. Only new and changed files
    are cut and encoded; rows of files that are gone go.
    """
    known = index.select("source", "file_digest").distinct()
    files = docs.select("source", "text", file_digest())
    kept = index.join(files.select("source", "file_digest"), ["source", "file_digest"], "left_semi")
    changed = files.join(known, ["source", "file_digest"], "left_anti").select("source", "text")
    return kept.withColumn("is_new", F.lit(False)).unionByName(build_index(changed, encoder).withColumn("is_new", F.lit(True)))


def search(index: DataFrame, questions: DataFrame, k: int = 4, encoder: Encoder | None = None) -> DataFrame:
    """``question_id, rank, source, chunk, distance``: the chunks nearest to each question (question_id, question).

    A text that is asked many times is encoded and searched once. Questions
    without terms have no hits.
    """
    asked = questions.where(F.col("question").isNotNull()).select("question_id", "question")
    texts = encode_texts(asked.select("question").distinct(), "question", encoder).where("vector is not null")
    hits = nearest(index, texts, k, ["source", "chunk"], "question")
    return asked.join(hits, "question").select("question_id", "rank", "source", "chunk", "distance")


def joint_ranking(word_hits: DataFrame, vector_hits: DataFrame, k: int = 4, damping: int = 60) -> DataFrame:
    """One ranking of the chunks that either search found (question_id, rank, source, chunk).

    A chunk scores ``1 / (damping + rank)`` in each ranking that holds it.
    Scores are compared after rounding to 12 decimals, ties by source, then chunk.
    """
    keys = ["question_id", "source", "chunk"]
    both = word_hits.select(*keys, F.col("rank").alias("word_rank")).join(
        vector_hits.select(*keys, F.col("rank").alias("vector_rank")), keys, "full"
    )

    def share(rank: str) -> Column:
        return F.coalesce(1.0 / (damping + F.col(rank)), F.lit(0.0))

    order = Window.partitionBy("question_id").orderBy(F.round("score", 12).desc(), "source", "chunk")
    ranked = both.withColumn("score", share("word_rank") + share("vector_rank")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "question_id", F.col("rank").cast("int").alias("rank"), "source", "chunk", "score", "word_rank", "vector_rank"
    )
