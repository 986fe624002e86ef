"""Best chunks of many questions by the words they share.

Questions and chunks are dealt out to blocks of bounded size. Every block of
questions meets every part of the chunks once, in one task, which adds up the
scores of one question at a time and returns only its best chunks. So the
scores of all pairs, of which there are far more than rows on either side, are
never held, sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Postings in one part of the chunks, and questions in one block.
PART_POSTINGS, QUESTION_BLOCK = 1_000_000, 32_768
# Scores whose sixth decimal may be equal differ by less than this.
ROUNDING = 2e-6


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0; of equal ones (to 6 decimals) the first."""
    close = np.flatnonzero(score > 0)
    if len(close) > k:
        found = score[close]
        close = close[found >= np.partition(found, -k)[-k] - ROUNDING]
    return close[np.argsort(-np.round(score[close], 6), kind="stable")[:k]]


def _per_question(weights: DataFrame) -> DataFrame:
    """``words, terms, weights``: one row for each question, its terms in ascending order."""
    rows = weights.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("w"))
    return rows.select("words", F.col("w.term").alias("terms"), F.col("w.weight").alias("weights"))


def _starts(source: pa.Array, chunk: pa.Array) -> np.ndarray:
    """Places at which another chunk begins."""
    if not len(source):
        return np.empty(0, np.int64)
    other = pc.or_(pc.not_equal(source[1:], source[:-1]), pc.not_equal(chunk[1:], chunk[:-1]))
    return np.flatnonzero(np.concatenate([[True], other.to_numpy(zero_copy_only=False)]))


def _packed(postings: DataFrame) -> DataFrame:
    """``source, chunk, terms, weights``: neighbouring postings of one chunk in one row.

    An index holds the postings of a chunk side by side, so that this takes hardly
    more than one row for each chunk and needs no shuffle.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = _starts(batch["source"], batch["chunk"])
            ends = pa.array(np.append(starts, batch.num_rows), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, batch[c]) for c in ("term", "weight")]
            keys = batch.select(["source", "chunk"]).take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([*keys.columns, *lists], ["source", "chunk", "terms", "weights"])

    return postings.select("source", "chunk", "term", "weight").mapInArrow(
        pack, "source string, chunk int, terms array<string>, weights array<double>"
    )


def best_chunks(postings: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """``words, source, chunk, score``: for each question, the ``k`` best chunks of every part of the index.

    ``postings`` holds ``term, source, chunk, weight`` and ``questions``
    ``words, term, weight``, where ``words`` names the question. A score is the
    sum of weight products over shared terms.
    """
    asked, held = _per_question(questions), _packed(postings)
    parts = max(1, -(-postings.count() // PART_POSTINGS))
    blocks = max(1, -(-asked.count() // QUESTION_BLOCK))
    # A fixed partition count: the work lies in the pairs, not in the size of the rows.
    tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def own(n: int, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = asked.select("*", own(blocks, "words").alias("block"), every(parts).alias("part"))
    held = held.select("*", every(blocks).alias("block"), own(parts, "source", "chunk").alias("part"))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by([("source", "ascending"), ("chunk", "ascending")]).combine_chunks()
        # A chunk whose postings lay apart has several rows.
        first = _starts(held["source"].combine_chunks(), held["chunk"].combine_chunks())
        names = held.select(["source", "chunk"]).take(pa.array(first))
        numbers = np.repeat(np.arange(len(first)), np.diff(np.append(first, held.num_rows)))
        terms = pc.list_flatten(held["terms"]).combine_chunks().dictionary_encode()
        codes = terms.indices.to_numpy()
        # The chunks of one term, and their weights, lie side by side.
        by_term = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes, minlength=len(terms.dictionary)))
        starts = np.concatenate([[0], ends])
        chunks = np.repeat(numbers, pc.list_value_length(held["terms"]).to_numpy())[by_term]
        weights = pc.list_flatten(held["weights"]).to_numpy()[by_term]

        sought = pc.index_in(pc.list_flatten(asked["terms"]), value_set=terms.dictionary)
        sought = pc.fill_null(sought, -1).to_numpy()
        shares = pc.list_flatten(asked["weights"]).to_numpy()
        last = np.cumsum(pc.list_value_length(asked["terms"]).to_numpy())
        wanted, rows, scores, at = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)], 0
        for i, end in enumerate(last):
            score = np.zeros(names.num_rows)
            for code, share in zip(sought[at:end], shares[at:end]):
                if code >= 0:
                    span = slice(starts[code], starts[code + 1])
                    score[chunks[span]] += share * weights[span]
            at, found = end, _best(score, k)
            wanted.append(np.full(len(found), i))
            rows.append(found)
            scores.append(score[found])
        taken = names.take(pa.array(np.concatenate(rows)))
        taken = taken.add_column(0, "words", asked["words"].take(pa.array(np.concatenate(wanted))))
        return taken.append_column("score", pa.array(np.concatenate(scores)))

    asked, held = (side.repartition(tasks, "block", "part").groupBy("block", "part") for side in (asked, held))
    return asked.cogroup(held).applyInArrow(meet, "words string, source string, chunk int, score double")
