"""Exact search for the largest inner products, by distance to pivots.

Each part of the table keys its vectors by their nearest pivot and the
distance to it, which cuts the space into rings. A query looks at its nearest
ring first and then at the others, leaving out every ring that the triangle
inequality puts farther away than its k-th best find.

Defined results: vectors that are null, empty, or hold a null or non-finite
component take no part. A query never finds rows of its own id. Equal scores
go by the smaller id. With fewer than k candidates all are found. Scores are
exact while inner products stay below 2**49.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vector_blocks import is_whole, nearest, with_equal_norms

PIVOTS, RING_VECTORS = 32, 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def rings(vectors: np.ndarray, pivots: np.ndarray) -> list[tuple[np.ndarray, int, float, float]]:
    """Rows of each ring, its pivot, and its inner and outer distance."""
    away = distances(vectors, pivots)
    pivot = away.argmin(1)
    away = away[np.arange(len(vectors)), pivot]
    order = np.lexsort((away, pivot))
    cuts = np.flatnonzero(np.diff(pivot[order])) + 1
    found = []
    for own in np.split(order, cuts):
        for at in range(0, len(own), RING_VECTORS):
            ring = own[at : at + RING_VECTORS]
            found.append((ring, int(pivot[ring[0]]), float(away[ring[0]]), float(away[ring[-1]])))
    return found


def search_rings(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k candidates with the largest whole-numbered inner products; see ``vector_blocks.Search``."""
    n, m = len(ids), len(query_ids)
    place = np.empty(n, np.int64)
    place[np.lexsort((np.arange(n), ids))] = np.arange(n)  # smaller ids first among equal scores
    full = with_equal_norms(vectors)
    asked = np.column_stack([queries, np.zeros(m)])
    pivots = full[np.random.default_rng(0).choice(n, min(n, PIVOTS), replace=False)]
    cut = rings(full, pivots)
    to_pivots = distances(asked, pivots)
    least = np.stack([np.maximum(np.maximum(to_pivots[:, p] - outer, inner - to_pivots[:, p]), 0) for _, p, inner, outer in cut], 1)
    reach = np.einsum("ij,ij->i", queries, queries) + np.einsum("ij,ij->i", full, full).max()  # squared distance + 2 * score
    none = np.iinfo(np.int64).min
    best = np.full((m, k), none)  # score and place in one number, so that greater is better

    def visit(ring: np.ndarray, who: np.ndarray) -> None:
        scores = np.rint(queries[who] @ vectors[ring].T).astype(np.int64)
        keys = scores * (n + 1) + (n - place[ring])
        keys[query_ids[who][:, None] == ids[ring]] = none
        both = np.concatenate([best[who], keys], 1)
        best[who] = np.partition(both, both.shape[1] - k, 1)[:, -k:]

    first = least.argmin(1)
    for r in np.argsort(least.mean(0)):
        own = np.flatnonzero(first == r)
        if len(own):
            visit(cut[r][0], own)
    for r in np.argsort(least.mean(0)):
        worst = best.min(1)
        far = np.sqrt(np.maximum(reach - 2.0 * (worst // (n + 1)), 0))
        near = (worst == none) | (least[:, r] <= far * (1 + 1e-9) + 1e-6)
        who = np.flatnonzero(near & (first != r))
        if len(who):
            visit(cut[r][0], who)
    query, column = np.nonzero(best != none)
    keys = best[query, column]
    score = (keys - 1) // (n + 1)
    at_place = np.empty(n, np.int64)
    at_place[place] = np.arange(n)
    return query, at_place[n - (keys - score * (n + 1))], score.astype(np.float64)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best rows for every twentieth vector, on components in steps of 1/64."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = table.where(is_whole(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    return nearest(whole.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0, 20, search_rings, "long")
