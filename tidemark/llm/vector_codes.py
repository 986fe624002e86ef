"""Compress vectors to sixteen one-byte codes by product quantisation in whole numbers.

Components are scaled to integers, so distances, sums and means are exact and
do not depend on how rows are dealt out. A vector is cut into parts, and each
part is replaced by the nearest entry of its codebook.

The nearest entry is found through a grid. A part lies in a box of the grid,
and for each box met so far the worker keeps the entries that can be nearest
to some point of it: those whose least distance to the box is not above the
smallest greatest distance of any entry. Only they are measured exactly.

Defined results: vectors that are null or hold null or non-finite components are left
out. Shorter vectors count as ending in zeros, up to a length that the parts
divide. Scaled components beyond 2**27 either way count as 2**27, so that
distances fit 64 bits. Fewer vectors than a codebook has entries give smaller
codebooks; an empty table gives no codes. Rows with the same id are coded alike
and each on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.joins import broadcast_if_small
from tidemark.llm.stored import stored
from tidemark.llm.vector_blocks import matrix

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
GREATEST = 1 << 27
# Boxes that a worker keeps for each part; those met later are worked out anew.
MAX_BOXES = 20_000
# Differences of components that are held at once.
MAX_DIFFERENCES = 2_000_000


def scaled(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of integers."""
    whole = np.floor(matrix(column, width) * SCALE)
    return np.clip(whole, -GREATEST, GREATEST).astype(np.int64)


class GridCodebook:
    """A part's codebook with the entries that matter in each box of the grid."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Boxes about half as wide as the entries lie apart, at a power of two.
        spread = float(entries.std(0).mean())
        self._shift = max(0, int(np.log2(max(spread / 2, 1))))
        self._slot: dict[bytes, int] = {}
        self._near = np.zeros((0, len(entries)), bool)

    def candidates(self, boxes: np.ndarray) -> np.ndarray:
        """For each box, whether an entry can be the nearest to a point of it."""
        low = (boxes << self._shift)[:, None, :]
        high = low + (1 << self._shift) - 1
        outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        across = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        least, greatest = (outside * outside).sum(2), (across * across).sum(2)
        return least <= greatest.min(1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry's number, the lower on a tie, and squared distance of each point."""
        boxes = np.ascontiguousarray(points >> self._shift)
        keys = boxes.view(np.dtype((np.void, boxes.itemsize * boxes.shape[1]))).ravel().tolist()
        slots = np.fromiter((self._slot.get(key, -1) for key in keys), np.int64, len(keys))
        near = self._near[slots] if len(self._near) else np.zeros((len(points), len(self.entries)), bool)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new = {keys[i]: i for i in missing.tolist()}
            found = self.candidates(boxes[list(new.values())])
            place = {key: i for i, key in enumerate(new)}
            near[missing] = found[[place[keys[i]] for i in missing.tolist()]]
            kept = list(new)[: MAX_BOXES - len(self._slot)]
            self._slot.update(zip(kept, range(len(self._slot), len(self._slot) + len(kept))))
            self._near = np.concatenate([self._near, found[: len(kept)]])
        row, entry = np.nonzero(near)
        apart = points[row] - self.entries[entry]
        distance = (apart * apart).sum(1)
        first = np.searchsorted(row, np.arange(len(points)))
        least = np.minimum.reduceat(distance, first)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(hits, first)]], least


def _small(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose distances to a codebook fit in memory, however long the vectors are."""
    rows = max(1, MAX_DIFFERENCES // codebooks[0].size)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _assigned(batch: pa.RecordBatch, books: list[GridCodebook], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch's parts (vector, part, component), their entries' numbers and their squared distances."""
    parts = scaled(pa.chunked_array([batch["vector"]]), width).reshape(batch.num_rows, len(books), -1)
    found = [book.nearest(parts[:, i]) for i, book in enumerate(books)]
    return parts, np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to the entries before."""
    n_parts, n_entries, part_width = codebooks.shape

    def sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [GridCodebook(c) for c in codebooks]
        totals = np.zeros((n_parts * n_entries, part_width), np.int64)
        counts = np.zeros(n_parts * n_entries, np.int64)
        for batch in _small(batches, codebooks):
            parts, codes, _ = _assigned(batch, books, n_parts * part_width)
            at = codes + np.arange(n_parts) * n_entries
            np.add.at(totals, at, parts)
            np.add.at(counts, at, 1)
        used = np.flatnonzero(counts)
        component = np.tile(np.arange(part_width), len(used))
        columns = [np.repeat(used, part_width), component, totals[used].ravel(), np.repeat(counts[used], part_width)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["entry", "component", "total", "parts"])

    sums = vectors.select("vector").mapInArrow(sum_task, "entry long, component long, total long, parts long")
    means = sums.groupBy("entry", "component").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).toArrow()
    entry, component, total, parts = (means[c].to_numpy() for c in means.column_names)
    flat = codebooks.reshape(-1, part_width).copy()
    flat[entry, component] = total // parts
    return flat.reshape(codebooks.shape)


def learn_codebooks(vectors: DataFrame) -> np.ndarray | None:
    """Codebooks (part, entry, component) of ``vectors`` (vec_id, vector), starting from the smallest ids; None if there are none."""
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // PARTS)) * PARTS
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(ENTRIES).toArrow()
    codebooks = np.ascontiguousarray(scaled(first["vector"], width).reshape(first.num_rows, PARTS, -1).transpose(1, 0, 2))
    for _ in range(ROUNDS):
        codebooks = refined(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Vec_id, label, ``codes`` (a byte for each part) and ``error``, the squared distance to what the codes stand for."""
    n_parts, _, part_width = codebooks.shape

    def encode_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [GridCodebook(c) for c in codebooks]
        for batch in _small(batches, codebooks):
            _, codes, distances = _assigned(batch, books, n_parts * part_width)
            rows = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            columns = [batch["vec_id"], batch["label"], rows, pa.array(distances.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode_task, f"vec_id long, label {label}, codes binary, error long")


def decode_vectors(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that rows of codes stand for."""
    return codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1) / SCALE


def codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from all of ``vectors`` (vec_id, vector, label), then code each, with the error of its label as a whole."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vector").isNotNull() & finite)
    codebooks = learn_codebooks(whole)
    if codebooks is None:
        codebooks = np.zeros((PARTS, 1, 1), np.int64)
    coded = stored(encode_vectors(whole, codebooks), "vector-codes")
    errors = broadcast_if_small(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return compressed(embeddings.select("vec_id", F.col("embedding").alias("vector"), "label"))
