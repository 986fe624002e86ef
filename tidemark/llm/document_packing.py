"""Pack documents into training sequences by best-fit decreasing.

A document longer than a window is first cut into full windows and a rest. The
rests and the short documents go, longest first, each into the open window that
it fills best: a segment tree over the room left in the open windows finds the
tightest one. Where windows still have gaps, as when all documents have the
same awkward length, the emptiest windows are cut up to fill the others. What
remains at the end of a task is cut at powers of two, which are sizes that
training takes without padding.

Every task packs the documents that it reads, in blocks of bounded size, and
hands the last, not yet full window on to its next block. So nothing is
shuffled, and a task that is run again packs the same way.

Defined results: a null text counts as an empty one and has the end id alone.
Rows with the same doc_id are packed as separate documents. Other columns are
not read. An empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batch_encoder import BatchEncoder, slices

WINDOW = 1024
# A gap below this many tokens stays; no document is cut for less.
LEAST_CUT = 8
# Tokens that are packed together.
BLOCK_TOKENS = 4_000_000


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Piece:
    """A stretch of a document's ids."""

    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:at]), replace(self, start=self.start + at, ids=self.ids[at:])


class OpenWindows:
    """Windows filed by the room left in them; a segment tree counts those below each node."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._held = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._held[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        self._count(room, 1)

    def take(self, least_room: int) -> tuple[int, int] | None:
        """Remove the tightest window with at least that room: (room, window), or None."""
        node = least_room + self._leaves
        while not self._held[node]:
            while node & 1:  # a right child: whatever has more room lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._held[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return room, self._windows[room].pop()


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """For each window, the numbers of the lengths that it holds."""
    filled: list[list[int]] = []
    still_open = OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, at = still_open.take(lengths[i]) or (window, len(filled))
        if at == len(filled):
            filled.append([])
        filled[at].append(i)
        if room > lengths[i]:
            still_open.add(room - lengths[i], at)
    return filled


def close_gaps(windows: list[list[Piece]], window: int, least_cut: int = LEAST_CUT) -> list[list[Piece]]:
    """Fill gaps of ``least_cut`` or more from the emptiest windows; only the last window may keep one."""
    rooms = [window - sum(len(p.ids) for p in pieces) for pieces in windows]
    order = sorted(range(len(windows)), key=rooms.__getitem__)
    first, last = 0, len(order) - 1
    while first < last:
        taking, giving = order[first], order[last]
        if rooms[taking] < least_cut:
            first += 1
        elif not windows[giving]:
            last -= 1
        else:
            piece = windows[giving].pop()
            if len(piece.ids) > rooms[taking]:
                piece, rest = piece.cut(rooms[taking])
                windows[giving].append(rest)
            windows[taking].append(piece)
            rooms[taking] -= len(piece.ids)
            rooms[giving] += len(piece.ids)
    return [windows[i] for i in order if windows[i]]


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut the pieces of one window into sequences whose sizes are powers of two, largest first."""
    left = sum(len(p.ids) for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            sequence.append(piece)
            room -= len(piece.ids)
        yield sequence


def pack(blocks: Iterator[list[Piece]], window: int = WINDOW) -> Iterator[list[Piece]]:
    """Sequences of at most ``window`` ids from blocks of whole documents."""
    rests: list[Piece] = []
    for block in blocks:
        for piece in block:
            while len(piece.ids) >= window:
                full, piece = piece.cut(window)
                yield [full]
            if len(piece.ids):
                rests.append(piece)
        filled = best_fit([len(p.ids) for p in rests], window)
        windows = close_gaps([[rests[i] for i in found] for found in filled], window)
        rests = []
        if windows and sum(len(p.ids) for p in windows[-1]) <= window - LEAST_CUT:
            rests = windows.pop()
        yield from windows
    yield from powers_of_two(rests)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> BatchEncoder:
    return BatchEncoder(tokenizer_json)


def _blocks(batches: Iterator[pa.RecordBatch], encoder: BatchEncoder, end_id: int) -> Iterator[list[Piece]]:
    """The documents of a task with their ids, in blocks of about BLOCK_TOKENS."""
    block: list[Piece] = []
    held = 0
    for batch in batches:
        for rows in slices(batch["text"]):
            ids, counts = encoder.encode_batch(batch["text"].slice(rows.start, len(rows)))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            ends += np.arange(1, len(ends) + 1)
            for doc_id, start, end in zip(batch["doc_id"].slice(rows.start, len(rows)).to_pylist(), [0, *ends.tolist()], ends.tolist()):
                block.append(Piece(doc_id, 0, ids[start:end], end - start))
            held += len(ids)
            if held >= BLOCK_TOKENS:
                yield block
                block, held = [], 0
    yield block


def pack_documents(docs: DataFrame, end_id: int = 0, window: int = WINDOW, tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text), each ended by ``end_id``: one row for each piece of a document.

    A piece has its document's id and tokens, the place of its first id in the
    document (``start``), its ``ids`` as little-endian unsigned 32-bit
    integers, and its place in a sequence. The pieces of a sequence follow each
    other in one partition.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of a task's own, as in monotonically_increasing_id.
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for sequence in pack(_blocks(batches, _encoder(shared.value), end_id), window):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.ids.tobytes(), p.doc_tokens, sequence_id, offset))
                offset += len(p.ids)
            sequence_id += 1
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack_task, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    length = (F.octet_length("ids") / 4).cast("long")
    return packed.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
