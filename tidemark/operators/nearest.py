"""Exact nearest neighbours of many vectors among many.

Questions and index rows are dealt out to blocks of bounded size. Every block
of questions meets every part of the index once, in one task, which returns
only its best rows, so neither side ever passes through one task or the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each index row travels once for every block of questions, and each question once
# for every part of the index. So there are only about as many meetings as keep a
# cluster busy, unless blocks and parts would outgrow a task's memory.
MEETINGS, SMALLEST = 64, 1024
INDEX_PART, QUESTION_BLOCK = 32_768, 32_768
# Distances that a task holds at a time.
HELD_DISTANCES = 1 << 23
# Distances closer than this share of the vectors' size can change places when computed another way.
SLACK = 2e-6


def _by_length(column: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    rows = column.combine_chunks()
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    ends = np.cumsum(lengths := np.diff(rows.offsets.to_numpy()))
    if len(lengths) and lengths[0] and (lengths == lengths[0]).all():
        return {int(lengths[0]): (np.arange(len(lengths)), flat.reshape(len(lengths), -1))}
    found = {}
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        found[int(length)] = at, flat[(ends[at] - length)[:, None] + np.arange(length)]
    return found


def _best(question: np.ndarray, vectors: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the ``k`` nearest vectors; of equally near ones the first."""
    close = np.arange(len(rough))
    if len(rough) > k:
        # Rough distances come from a product of matrices, whose rounding grows with the vectors.
        slack = SLACK * (1 + np.sqrt((question * question).sum()) + rough.max())
        close = np.flatnonzero(rough <= np.partition(rough, k - 1)[k - 1] + slack)
    # Summed component by component, so that a distance does not depend on the block it is found in.
    distance = np.sqrt(np.cumsum((vectors[close] - question) ** 2, axis=1)[:, -1])
    order = np.argsort(np.round(distance, 6), kind="stable")[:k]
    return close[order], distance[order]


def meetings(index: DataFrame, questions: DataFrame, keys: list[str], question_key: str) -> tuple[DataFrame, DataFrame]:
    """Questions and index rows with the ``block`` and ``part`` of every meeting that they take part in."""
    held_rows, asked_rows = index.count(), questions.count()
    size = max(SMALLEST, math.isqrt(held_rows * asked_rows // MEETINGS))
    parts = max(1, -(-held_rows // min(size, INDEX_PART)))
    blocks = max(1, -(-asked_rows // min(size, QUESTION_BLOCK)))

    def own(n: int, columns: list[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = questions.select(question_key, "vector", own(blocks, [question_key]).alias("block"), every(parts).alias("part"))
    held = index.select(*keys, "vector", every(blocks).alias("block"), own(parts, keys).alias("part"))
    return asked, held


def nearest(index: DataFrame, questions: DataFrame, k: int, keys: list[str], question_key: str) -> DataFrame:
    """The ``k`` nearest index rows (``keys``, vector) of each question (``question_key``, vector).

    Returns ``question_key, rank, keys, distance`` by Euclidean distance,
    compared after rounding to 6 decimals, ties by ``keys``. Index rows whose
    vector has another length than a question's are skipped for it.
    """

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by([(key, "ascending") for key in keys])
        wanted, rows, distances = [], [], []
        if asked.num_rows and held.num_rows:
            candidates = _by_length(held["vector"])
            for length, (at, vectors) in _by_length(asked["vector"]).items():
                if length not in candidates:
                    continue
                places, others = candidates[length]
                sizes, step = (others * others).sum(1), max(1, HELD_DISTANCES // len(others))
                for first in range(0, len(vectors), step):
                    some = vectors[first : first + step]
                    squares = (some * some).sum(1)[:, None] + sizes - 2.0 * some @ others.T
                    rough = np.sqrt(np.maximum(squares, 0.0))
                    for i, question in enumerate(some):
                        found, distance = _best(question, others, rough[i], k)
                        wanted.append(np.full(len(found), at[first + i]))
                        rows.append(places[found])
                        distances.append(distance)
        taken = held.select(keys).take(pa.array(np.concatenate(rows) if rows else [], pa.int64()))
        ids = asked[question_key].take(pa.array(np.concatenate(wanted) if wanted else [], pa.int64()))
        return taken.add_column(0, question_key, ids).append_column("distance", pa.array(np.concatenate(distances) if distances else [], pa.float64()))

    fields = [f"`{question_key}` {questions.schema[question_key].dataType.simpleString()}"]
    fields += [f"`{key}` {index.schema[key].dataType.simpleString()}" for key in keys]
    # A fixed partition count: the work lies in the pairs, not in the size of the rows.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, held = (side.repartition(tasks, "block", "part").groupBy("block", "part") for side in meetings(index, questions, keys, question_key))
    met = asked.cogroup(held).applyInArrow(meet, ", ".join([*fields, "distance double"]))
    order = Window.partitionBy(question_key).orderBy(F.round("distance", 6), *keys)
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(question_key, F.col("rank").cast("int").alias("rank"), *keys, "distance")
