"""Encode each distinct word of a worker's texts once.

A tokenizer treats the words of a text independently of each other, so the
ids of a text are the joined ids of its words. Words repeat a great deal, so
each Python worker keeps the ids of the words it has met and asks the
tokenizers library only for new ones. The ids are those of the whole text;
only the work is less.
"""

from __future__ import annotations

import os
from array import array

from tokenizers import Tokenizer

# One task uses one core; the library's own threads would compete for it.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Words that one worker keeps, at about 200 bytes each. Frequent words come
# early, so what arrives later is encoded anew each time, at no loss but time.
MAX_WORDS = 1_200_000
# Longer runs without a space hardly repeat and would only take memory.
MAX_WORD_CHARS = 64


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, prefix: str = "", max_words: int = MAX_WORDS):
        super().__init__()
        self._encode = tokenizer.encode
        self._prefix = prefix
        self._max_words = max_words

    def __missing__(self, word: str) -> bytes:
        found = array("I", self._encode(self._prefix + word, None, False, False).ids).tobytes()
        if len(word) <= MAX_WORD_CHARS and len(self) < self._max_words:
            self[word] = found
        return found
