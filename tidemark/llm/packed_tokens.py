"""Token ids in files of fixed-width bits.

Every id takes the fewest bits that the vocabulary needs. The ids of one
document are a block that starts at a whole byte, and the file ends with the
blocks' offsets, so any document, or any id in it, is found by arithmetic and
unpacked by numpy without reading what comes before.

A file, all numbers little-endian:

    blocks | doc ids (int64) | byte offsets (int64, one more than documents)
    | id offsets (int64, one more than documents) | footer (see FOOTER)

Documents lie in ascending order of id, within a file and from file to file.
Files are written by the tasks to the shared folder under names of their own,
and only the files of tasks that succeeded are listed, so a lost or repeated
task leaves nothing wrong behind.

Defined results: a null text counts as an empty one and has the end id alone.
Documents with the same id lie next to each other. Strings that look like
special tokens are ordinary text. An empty table gives no files.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.span_memo import WordIds
from tidemark.llm.stored import new_folder

FOOTER = "<4sHHQQ"  # mark, version, bits for each id, documents, ids
MARK = b"PTOK"
# str.split cuts at these, but the tokenizer takes them for signs.
_FALSE_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")


def default_tokenizer_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits, one id after the other."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(block: bytes, bits: int, count: int, first: int = 0) -> np.ndarray:
    """``count`` ids of a block from number ``first`` on."""
    at = (first + np.arange(count, dtype=np.int64)) * bits
    padded = np.frombuffer(block + bytes(8), np.uint8)
    byte = at >> 3
    window = np.zeros(count, np.uint64)
    for i in range((bits + 7) // 8 + (bits % 8 != 0)):
        window |= padded[byte + i].astype(np.uint64) << np.uint64(8 * i)
    return ((window >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, as the tasks see it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri) if ":" in uri else os.path.abspath(uri))


class TokenFile:
    """Random access to one file of packed ids."""

    def __init__(self, path: str):
        system, name = open_folder(path)
        self._file = system.open_input_file(name)
        end, size = self._file.size(), struct.calcsize(FOOTER)
        mark, _, self.bits, documents, self.n_ids = struct.unpack(FOOTER, self._file.read_at(size, end - size))
        if mark != MARK:
            raise ValueError(f"not a file of packed token ids: {path}")
        table = 8 * (3 * documents + 2)
        numbers = np.frombuffer(self._file.read_at(table, end - size - table), "<i8")
        self.doc_ids, self.offsets, self.starts = np.split(numbers, [documents, 2 * documents + 1])

    def ids(self, document: int) -> np.ndarray:
        """All ids of the file's document number ``document``."""
        return self.slice(document, 0, int(self.starts[document + 1] - self.starts[document]))

    def slice(self, document: int, first: int, count: int) -> np.ndarray:
        """Some ids of a document, reading only their bytes."""
        low, high = first * self.bits // 8, -(-(first + count) * self.bits // 8)
        block = self._file.read_at(high - low, int(self.offsets[document]) + low)
        skipped = first * self.bits - low * 8
        if skipped % self.bits == 0:
            return unpack(block, self.bits, count, skipped // self.bits)
        shifted = np.packbits(np.unpackbits(np.frombuffer(block, np.uint8), bitorder="little")[skipped:], bitorder="little")
        return unpack(shifted.tobytes(), self.bits, count)

    def close(self) -> None:
        self._file.close()


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return WordIds(tokenizer)


def encode(text: str, word_ids: WordIds) -> bytes:
    """Ids of a text for a tokenizer that drops white space and joins nothing across it."""
    if any(sign in text for sign in _FALSE_SPACES):
        return word_ids[text]
    return b"".join(map(word_ids.__getitem__, text.split()))


@dataclass(frozen=True)
class TokenFiles:
    """The files of one run in document order: path, documents and ids of each."""

    paths: list[str]
    documents: list[int]
    ids: list[int]


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None) -> TokenFiles:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id`` and write the files.

    One file comes from each of the session's shuffle partitions, cut by
    document id. Texts are shuffled, as they take less room than their ids,
    and are encoded as they are written.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    bits, shared = bits_for(max(vocabulary, end_id + 1)), spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, end = _word_ids(shared.value), np.array([end_id], "<u4").tobytes()
        doc_ids: list[int] = []
        sizes, counts = [0], [0]
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                system, path = open_folder(folder)
                system.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.ptok"
                out = system.open_output_stream(f"{path}/{name}")
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(encode(text.as_py() or "", word_ids) + end, "<u4")
                block = pack(ids, bits)
                out.write(block)
                doc_ids.append(doc_id)
                sizes.append(len(block))
                counts.append(len(ids))
        if out is not None:
            for numbers in (doc_ids, np.cumsum(sizes), np.cumsum(counts)):
                out.write(np.asarray(numbers, "<i8").tobytes())
            out.write(struct.pack(FOOTER, MARK, 1, bits, len(doc_ids), sum(counts)))
            out.close()
            row = {"first": [doc_ids[0]], "name": [name], "documents": [len(doc_ids)], "ids": [sum(counts)]}
            yield pa.RecordBatch.from_pydict(row)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    # One short row for each file comes back.
    files = ordered.mapInArrow(write, "first long, name string, documents long, ids long").collect()
    files.sort(key=lambda f: f["first"])
    return TokenFiles([f"{folder}/{f['name']}" for f in files], [f["documents"] for f in files], [f["ids"] for f in files])


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """The documents of the files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value.
    """
    starts = np.cumsum([0, *files.ids])[:-1].tolist()
    listed = spark.createDataFrame(list(zip(files.paths, starts)), "path string, base long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                file = TokenFile(path)
                for at in range(0, len(file.doc_ids), 1000):
                    some = range(at, min(at + 1000, len(file.doc_ids)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.doc_ids[some.start : some.stop]),
                            pa.array(base + file.starts[some.start : some.stop]),
                            pa.array([file.ids(i).tobytes() for i in some], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )
                file.close()

    return listed.repartition(max(1, len(files.paths))).mapInArrow(read, "doc_id long, start long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to packed files and report what the files hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = write_token_files(docs, new_folder(spark, "token-files"), end_id=2)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
