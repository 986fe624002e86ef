"""Token ids against the public libraries, and exact round trips."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, packed_tokens
from tidemark.llm.batch_encoder import BatchEncoder
from tidemark.llm.stored import new_folder

# Made-up texts with odd white space, marks, control signs and special-token look-alikes.
PIECES = ["a", "B ", " ", "\n", " the", "'s", "é", "日本", "\x1c", "12", "　", "!", "  ", "J̌", "🙂", "Σ", "<|endoftext|>", "\x00"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(n)]


def test_byte_bpe_equals_tiktoken(spark):
    ranks = byte_bpe.token_bytes(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    texts = {i: t for i, t in enumerate([*odd_texts(500), "word " * 20_000, None])}
    rows = byte_bpe.encoded_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.array(reference.encode_ordinary(text), "<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_offsets_of_split_characters():
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    table = byte_bpe.token_bytes(ranks)
    ids = BatchEncoder(byte_bpe.build_tokenizer(ranks).to_str()).encode("a🙂é the")
    starts = byte_bpe.char_starts(ids, table)
    assert starts[0] == 0 and starts[-1] == 3 and sorted(set(starts)) == [0, 1, 2, 3]


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    block = packed_tokens.pack(ids, bits)
    assert len(block) == -(-1001 * bits // 8)
    assert (packed_tokens.unpack(block, bits, 1001) == ids).all()
    assert (packed_tokens.unpack(block, bits, 7, 500) == ids[500:507]).all()


def test_token_files(spark):
    texts = [*odd_texts(300), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    files = packed_tokens.write_token_files(docs, new_folder(spark, "files"), end_id=2)
    tokenizer = Tokenizer.from_file(packed_tokens.default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = packed_tokens.read_token_files(spark, files).collect()
    assert sorted((r.doc_id, r.start, zlib.crc32(r.ids)) for r in found) == expected
    file = packed_tokens.TokenFile(files.paths[0])
    whole = file.ids(3)
    assert (file.slice(3, 1, len(whole) - 1) == whole[1:]).all()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_tokens.write_token_files(docs, new_folder(spark, "files"), end_id=2).paths == []
    assert byte_bpe.encoded_documents(docs).count() == 0
