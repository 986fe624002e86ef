"""Search a table of vectors in blocks: the frame that the search methods share.

Vectors are dealt out by a hash of their id to parts of bounded size, and
queries to blocks of bounded size. Every block meets every part once, in one
task, and each meeting returns only its best candidates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_VECTORS, BLOCK_QUERIES = 8192, 4096
# (query ids, queries, candidate ids, candidates, k) -> per found pair: row of the query, row of the candidate, score
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one counts as ending in zeros."""
    rows = column.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    full = np.zeros((len(rows), width))
    full[np.repeat(np.arange(len(rows)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return full


def nearest(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """The ``k`` best candidates of each query among all other rows of ``vectors`` (vec_id, vector).

    Returns query_id, rank from 1, vec_id and score; the higher score goes
    first, then the smaller id.
    """
    size = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).first()
    parts, blocks = max(1, -(-size["n"] // PART_VECTORS)), max(1, -(-size["queries"] // BLOCK_QUERIES))

    def dealt(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = vectors.where(is_query).select("vec_id", "vector", dealt(blocks, 1).alias("block"), each(parts).alias("part"))
    candidates = vectors.select("vec_id", "vector", each(blocks).alias("block"), dealt(parts, 2).alias("part"))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        if len(query_ids) and len(ids):
            width = max(int(np.diff(c.offsets.to_numpy()).max()) for t in (asked, held) for c in t["vector"].chunks if len(c))
            found = search(query_ids, matrix(asked["vector"], width), ids, matrix(held["vector"], width), k)
        query, candidate, score = found
        score = pa.array(score, pa.float64()).cast(pa.int64() if score_type == "long" else pa.float64())
        return pa.table({"query_id": query_ids[query], "vec_id": ids[candidate], "score": score})

    schema = f"query_id long, vec_id long, score {score_type}"
    met = queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")).applyInArrow(meet, schema)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def with_equal_norms(vectors: np.ndarray) -> np.ndarray:
    """Add a component that gives all vectors the greatest norm.

    Against a query with 0 there, the nearest vector is then the one with the
    largest inner product.
    """
    norms = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
