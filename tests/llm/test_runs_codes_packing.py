"""Periodic runs, vector codes and document packing against plain versions."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import document_packing, periodic_runs, vector_codes


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, trying each period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random) -> list[int]:
    kinds = rng.choice([1, 2, 2, 3, 5, 50])
    words = [rng.randrange(kinds) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(words))
        words[at:at] = ([rng.randrange(kinds) for _ in range(rng.randint(1, 20))] * 60)[: rng.randint(1, 60)]
    return words


def test_runs_against_every_period():
    rng = random.Random(1)
    for _ in range(1500):
        words = looping_words(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == brute_runs(words)


def test_long_repetitive_text_is_quick():
    assert periodic_runs.find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]
    assert periodic_runs.find_runs(np.arange(60_000) % 20_000).tolist() == [[0, 60_000, 20_000]]


def test_document_runs(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_BYTES", 500)
    rng = random.Random(2)
    gaps = [" ", "\t", "\r\n", "  "]
    texts = {0: None, 1: "", 2: " \n ", 3: "a " * 11, 4: "a " * 12, 5: "é " * 3000, 6: "A a " * 6, 7: "x y " * 6}
    for i in range(8, 200):
        texts[i] = "".join(f"w{w}{rng.choice(gaps)}" for w in looping_words(rng))
    # The second copy of each row must not be taken for a repetition of the first.
    rows = [(i, t, "x") for i, t in texts.items() for _ in range(2)]
    found = periodic_runs.document_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = brute_runs(words)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert (row.n_runs, (row.start, row.length, row.period)) == (len(runs), best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def plain_codes(vectors: dict[int, list[float]]):
    """Codes, errors and codebooks with every part measured against every entry."""
    parts = {i: np.floor(np.array(v, np.float64) * 256).astype(int).reshape(16, -1) for i, v in sorted(vectors.items())}
    books = [[p[k].tolist() for p in list(parts.values())[:64]] for k in range(16)]

    def nearest(k: int, part: np.ndarray) -> tuple[int, int]:
        return min((int(((part - entry) ** 2).sum()), j) for j, entry in enumerate(books[k]))

    for _ in range(2):
        members = defaultdict(list)
        for p in parts.values():
            for k in range(16):
                members[k, nearest(k, p[k])[1]].append(p[k])
        for (k, j), own in members.items():
            books[k][j] = [int(x) for x in np.sum(own, 0) // len(own)]
    found = {i: [nearest(k, p[k]) for k in range(16)] for i, p in parts.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("rows,boxes", [(400, 5), (400, 20_000), (20, 20_000)])
def test_vector_codes(spark, monkeypatch, rows, boxes):
    monkeypatch.setattr(vector_codes, "MAX_BOXES", boxes)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.2, 32).tolist() for i in range(rows)}
    vectors |= {i: vectors[3] for i in range(5, rows, 7)}  # equal vectors give equal entries, so ties
    labels = {i: None if i % 5 == 0 else i % 3 for i in vectors}
    odd = [(-1, None, 1), (-2, [float("nan")] * 32, 1), (-3, [float("inf")] * 32, 1), (-4, [None] * 32, None)]
    table = [(i, v, labels[i]) for i, v in vectors.items()] + odd
    found = vector_codes.compressed(spark.createDataFrame(table, "vec_id long, vector array<double>, label int")).collect()
    expected, digest = plain_codes(vectors)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    by_label = defaultdict(int)
    for i, (_, error) in expected.items():
        by_label[labels[i]] += error
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in found)


def test_vector_codes_of_nothing_and_of_odd_lengths(spark):
    schema = "vec_id long, vector array<double>, label int"
    assert vector_codes.compressed(spark.createDataFrame([(1, None, 1)], schema)).count() == 0
    short = vector_codes.compressed(spark.createDataFrame([(1, [0.5], 1), (2, [1.0] * 17, 1), (2, [1.0] * 17, 1), (3, [], 1)], schema)).collect()
    assert len(short) == 4 and all(r.error == 0 for r in short)


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(4)
    for window in (1, 7, 64, 100):
        lengths = [rng.randint(1, window) for _ in range(300)]
        rooms: list[int] = []
        held: list[list[int]] = []
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fitting = [r for r in rooms if r >= lengths[i]]
            if not fitting:
                rooms.append(window)
                held.append([])
                fitting = [window]
            at = max(k for k, r in enumerate(rooms) if r == min(fitting))
            rooms[at] -= lengths[i]
            held[at].append(lengths[i])
        found = document_packing.best_fit(lengths, window)
        assert sorted(window - sum(lengths[i] for i in f) for f in found) == sorted(rooms)


def check_packing(rows, texts: dict) -> float:
    """Whether every id lies in one piece and sequences have no gaps; returns the share of padding."""
    tokenizer = Tokenizer.from_file(document_packing.default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    padding = total = 0
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert size <= 1024
        padding += 0 if size & (size - 1) == 0 else 1024 - size
        total += size
    return padding / total


@pytest.mark.parametrize("block", [3000, document_packing.BLOCK_TOKENS])
def test_documents_are_packed_whole(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(document_packing, "BLOCK_TOKENS", block)
    rng = random.Random(6)
    # Made-up texts with odd white space, marks and special-token look-alikes.
    words = ["the", "of", "rain", "é", "日本", "🙂", "12", "", "\n", "　", "\x1c", "can't", "<|endoftext|>", "x" * 90]
    texts = {0: None, 1: "", 2: " ", 3: " the", 4: "rain " * 30_000, 5: "x" * 5000}
    for i in range(6, 400):
        texts[i] = " ".join(rng.choices(words, k=rng.choice([1, 5, 50, 500])))
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    assert check_packing(document_packing.packed_pieces(spark, str(tmp_path)).collect(), texts) < 0.01


def test_awkward_lengths_leave_no_gaps(spark, tmp_path):
    texts = {i: " the" * 600 for i in range(100)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert check_packing(document_packing.packed_pieces(spark, str(tmp_path)).collect(), texts) < 0.01


def test_nothing_to_pack(spark):
    assert document_packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
