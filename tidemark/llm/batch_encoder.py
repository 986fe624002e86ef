"""Encode whole batches of texts with a byte-level tokenizer, each distinct word once.

The tokenizer splits a text before every space that a word follows and encodes
what lies between on its own. So a batch is cut at its spaces by Arrow, each
distinct word is looked up among those the worker has met or encoded, and the
ids of the texts are gathered by numpy. They are the ids that the tokenizers
library gives for the whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.span_memo import WordIds

# Words that a worker keeps, and bytes of text that go through numpy at once.
MAX_WORDS = 600_000
SLICE_BYTES = 8 << 20

# A space before another white space or the end belongs to the run before it.
_SPACE_IN_RUN = re.compile(r" (?=\s|\Z)")
_WORD_START = re.compile(r"(?= \S)")


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """A worker's tokenizer, kept between its tasks, as building one leaves much memory in pieces."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


class BatchEncoder:
    """Ids by a tokenizer file's content; special tokens' names in a text are ordinary text."""

    def __init__(self, tokenizer_json: str, max_words: int = MAX_WORDS):
        tokenizer = _tokenizer(tokenizer_json)
        self._first = WordIds(tokenizer, max_words=max_words // 8)
        self._spaced = WordIds(tokenizer, prefix=" ", max_words=max_words)

    def encode(self, text: str) -> bytes:
        """One text's ids as little-endian unsigned 32-bit integers; a word takes the single space before it."""
        if not text:
            return b""
        words = _WORD_START.split(text) if _SPACE_IN_RUN.search(text) else re.split("(?= )", text)
        return self._first[words[0]] + b"".join([self._spaced[w[1:]] for w in words[1:]])

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has; null counts as empty."""
        pieces = pc.split_pattern(texts.fill_null(""), " ")
        ends = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        starts, ends = ends[:-1], ends[1:]
        words = pieces.flatten().dictionary_encode()
        at = words.indices.to_numpy().astype(np.int64)
        distinct = words.dictionary.to_pylist()
        entries = [self._spaced[w] for w in distinct]
        # The first word of a text has no space before it.
        first = [self._first[distinct[i]] for i in at[starts]]
        # A space before other white space or the end belongs to a run of white space: such texts are encoded whole.
        in_run = np.fromiter((not w or w[0].isspace() for w in distinct), bool, len(distinct))[at]
        in_run[starts] = False
        for row in np.unique(np.searchsorted(ends, np.flatnonzero(in_run), "right")).tolist():
            first[row] = self.encode(texts[row].as_py())
            at[starts[row] : ends[row]] = len(entries) + len(first)
        at[starts] = len(entries) + np.arange(len(first))
        entries += [*first, b""]
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        counts = sizes[at]
        shift = (np.cumsum(sizes) - sizes)[at] - (np.cumsum(counts) - counts)
        ids = np.frombuffer(b"".join(entries), "<u4")[np.arange(counts.sum()) + np.repeat(shift, counts)]
        return ids, np.add.reduceat(counts, starts) if len(starts) else counts


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[range]:
    """The rows of a column in groups of about ``size`` bytes, a very long text being a group of its own."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, before + size, "right")))
        yield range(at, end)
        at = end


def ids_column(encoder: BatchEncoder, texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> pa.Array:
    """The ids of each text as one binary value of little-endian unsigned 32-bit integers."""
    parts = [pa.array([], pa.binary())]
    for rows in slices(texts, slice_bytes):
        ids, counts = encoder.encode_batch(texts.slice(rows.start, len(rows)))
        offsets = np.concatenate([[0], 4 * np.cumsum(counts)]).astype(np.int32)
        parts.append(pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]))
    return pa.concat_arrays(parts)
