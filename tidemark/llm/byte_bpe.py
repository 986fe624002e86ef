"""Byte-level BPE: texts to token ids and back.

The vocabulary is a file of ranks (a base64 token and its rank per line). It
is turned into a model of the tokenizers library, whose alphabet has one
printable character for each byte. Texts are encoded in Arrow batches; ids
travel as little-endian unsigned 32-bit integers in one binary value, which
is compact, hashes the same everywhere and is read with ``numpy.frombuffer``.

Defined results: a null text has no tokens, like an empty one. Any text is
encoded whole, and decoding gives back its exact bytes. Strings that look
like special tokens are ordinary text. Other columns are left alone, since
the functions here take and return columns.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tidemark.llm.batch_encoder import BatchEncoder, ids_column

# Words that a task keeps and bytes of text that it encodes at once: with less, it takes less memory and more time.
MAX_WORDS, SLICE_BYTES = 300_000, 3 << 20
# How text is split before merging: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The rank file's content; it is read once by the session and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of each token, by id."""
    pairs = [line.split() for line in ranks.splitlines() if line.strip()]
    table = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        table[int(rank)] = base64.b64decode(token)
    return table


def build_tokenizer(ranks: bytes) -> Tokenizer:
    """A tokenizers model that merges the neighbours whose joint token ranks lowest.

    Ranks name no merges, so every way to cut a token into two tokens counts
    as a merge of that token's rank. A piece that is a token itself is taken
    whole.
    """
    alphabet = byte_alphabet()
    name = {token: "".join(alphabet[b] for b in token) for token in token_bytes(ranks) if token}
    rank_of = {token: rank for rank, token in enumerate(token_bytes(ranks)) if token}
    merges = []
    for token in rank_of:
        cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
        cuts = [cut for cut in cuts if cut[0] in rank_of and cut[1] in rank_of]
        cuts.sort(key=lambda cut: (rank_of[cut[0]], rank_of[cut[1]]))
        merges += [(name[left], name[right]) for left, right in cuts]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in rank_of.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def decode_bytes(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def char_starts(ids: bytes, table: list[bytes]) -> np.ndarray:
    """For each token, the index of the character that holds its first byte.

    Tokens can begin inside a character of several bytes; all tokens that
    share a character get its index.
    """
    tokens = [table[i] for i in np.frombuffer(ids, "<u4").tolist()]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    whole = np.frombuffer(b"".join(tokens), np.uint8)
    char_of_byte = np.cumsum((whole & 0xC0) != 0x80) - 1
    return char_of_byte[np.cumsum(lengths) - lengths].astype(np.int32)


def encode_text(spark: SparkSession, text: Column, ranks_path: str, max_words: int = MAX_WORDS) -> Column:
    """Token ids of a text column, as little-endian unsigned 32-bit integers.

    Each task keeps the ids of up to ``max_words`` words it has met, until it
    ends; a smaller number takes less memory and more time.
    """
    tokenizer = spark.sparkContext.broadcast(build_tokenizer(read_ranks(ranks_path)).to_str())

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(tokenizer.value, max_words)
        for texts in columns:
            yield ids_column(encoder, texts, SLICE_BYTES)

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for.

    A slice of a text's ids can begin or end inside a character, so the
    result is binary; ``decode(bytes, 'UTF-8')`` turns that of whole texts
    into a string.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        table = token_bytes(ranks.value)
        return pa.array([decode_bytes(i.as_py() or b"", table) for i in column], pa.binary())

    return decode(ids)


def token_offsets(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """For each token, the index of the character in which it starts."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def offsets(column: pa.Array) -> pa.Array:
        table = token_bytes(ranks.value)
        return pa.array([char_starts(i.as_py() or b"", table) for i in column], pa.list_(pa.int32()))

    return offsets(ids)


def encoded_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    spark, path = docs.sparkSession, ranks_path or default_ranks_path()
    encoded = docs.select("doc_id", encode_text(spark, F.col("text"), path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_ids(spark, F.col("ids"), path).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, reporting digests of both."""
    return encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
