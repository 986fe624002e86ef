"""Approximate search for the largest inner products, by counting collisions.

Each part of the table keeps its vectors sorted along random projections. A
query opens a window around its own place on every projection and widens all
windows step by step, which has the effect of hashing anew with wider buckets.
A vector that lies in enough windows is verified: its inner product is taken.
The search of a part ends when enough vectors are verified, at the latest when
the windows hold the whole part.

Defined results: vectors that are null, empty or zero, or hold a null or
non-finite component take no part. A query never finds rows of its own id.
Equal scores go by the smaller id. With fewer than k candidates in a part all
of them are verified.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vector_blocks import is_whole, nearest, with_equal_norms

PROJECTIONS = 32
# Share of the windows that a vector must lie in to be verified.
COLLISIONS = 0.7
# Windows begin at this share of the vectors and widen by this factor.
FIRST_WINDOW, WIDEN = 0.5, 1.15
# They begin no narrower than this share of the greatest distance: where most vectors
# are equal, half of them fit into a window without width, which cannot be widened.
NARROWEST = 0.01
# The search of a part ends when this share of its vectors is verified.
VERIFIED = 0.45


def search_windows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Up to k candidates with large inner products; see ``vector_blocks.Search``."""
    n = len(ids)
    full = with_equal_norms(vectors)
    lines = np.random.default_rng(0).standard_normal((full.shape[1], PROJECTIONS))
    placed = full @ lines
    order = np.argsort(placed, axis=0, kind="stable").T.copy()
    line = np.take_along_axis(placed.T, order, 1)
    centres = queries @ lines[:-1]
    # Half the width that holds the first share of an average projection.
    width = float(np.mean(np.quantile(np.abs(line - np.median(line, 1)[:, None]), FIRST_WINDOW, axis=1)))
    farthest = float(np.abs(line).max() + np.abs(centres).max())
    needed, enough = int(np.ceil(COLLISIONS * PROJECTIONS)), min(n, int(VERIFIED * n) + 2 * k)
    def ends(offset: float, side: str) -> np.ndarray:
        """Where each query's windows end: (queries, projections)."""
        return np.stack([np.searchsorted(line[i], centres[:, i] + offset, side) for i in range(PROJECTIONS)], 1)

    out = []
    count = np.zeros((len(query_ids), n), np.uint8)
    open_queries, low, high, reach = list(range(len(query_ids))), ends(0, "left"), ends(0, "left"), max(width, NARROWEST * farthest)
    while open_queries:
        new_low, new_high = ends(-reach, "left"), ends(reach, "right")
        waiting = []
        for q in open_queries:
            cuts = zip(order, new_low[q].tolist(), low[q].tolist(), high[q].tolist(), new_high[q].tolist())
            added = [rows[a:b] for rows, new_a, old_a, old_b, new_b in cuts for a, b in ((new_a, old_a), (old_b, new_b))]
            count[q] += np.bincount(np.concatenate(added), minlength=n).astype(np.uint8)
            hit = np.flatnonzero(count[q] >= needed) if reach < farthest else np.arange(n)
            if len(hit) < enough:
                waiting.append(q)
            else:
                out.append((q, *_verified(hit[ids[hit] != query_ids[q]], queries[q], ids, vectors, k)))
        open_queries, low, high, reach = waiting, new_low, new_high, reach * WIDEN
    query = np.repeat([q for q, _, _ in out], [len(rows) for _, rows, _ in out])
    return query, np.concatenate([rows for _, rows, _ in out]), np.concatenate([scores for _, _, scores in out])


def _verified(rows: np.ndarray, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best k of some rows by their true inner products."""
    scores = vectors[rows] @ query
    if len(rows) > k:
        some = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[some], scores[some]
    best = np.lexsort((ids[rows], -scores))[:k]
    # One order of adding up, whatever rows are verified together.
    return rows[best], np.array([float(np.dot(vectors[r], query)) for r in rows[best]])


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 best rows for every twentieth vector, with their inner products."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    usable = is_whole(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    vectors = table.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0, 20, search_windows, "double")
