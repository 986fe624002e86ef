"""Find stretches of text that repeat themselves word by word, and collapse them.

A run is a stretch of words in which words ``period`` apart are the same, with
the smallest such period, at least LEAST_WORDS words and two periods long, and
not extensible to either side.

The method is a dictionary of basic factors: every stretch of 4, 8, 16, ...
words gets a name, equal names meaning equal words, built from the names of
its halves. Where a factor of ``m`` words occurs again at most ``2 * m`` words
later, the distance is a possible period. Occurrences that follow each other at
one distance form an arithmetic progression, and of a progression only the
first member has to be paired with the others: were neither of two occurrences
the first, the run would reach further to the left. So the pairs stay in
proportion to the text. Each is extended to both sides by comparing names, and
of equal stretches the smallest period stays.

All documents of a batch are named together, with names of their own, which
spares numpy calls for each one. Factors that occur once are dropped at once,
so that ordinary text costs little.

Defined results: a null text, or one without words, has no runs and collapses
to an empty text. A text without runs keeps its words, joined by one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The shortest run. The smallest factor is so short that it fits twice into any run of that length.
LEAST_WORDS = 12
LEAST_FACTOR = 4
# Texts of about so many bytes are searched together.
GROUP_BYTES = 2 << 20


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and whether the key occurs more than once."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return names, counts[names] > 1


def factor_names(words: np.ndarray) -> list[np.ndarray]:
    """Names of the factors of 1, 2, 4, ... words that begin at each place, as far as any occurs twice.

    Factors that occur once have negative names, all different.
    """
    alone = -1 - np.arange(len(words), dtype=np.int32)
    levels = []
    names, again = _ranks(words)
    at = np.flatnonzero(again)
    while len(at):
        level = alone.copy()
        level[at] = names[again]
        levels.append(level)
        at = at[at + (1 << len(levels)) <= len(words)]
        right = level[at + (1 << (len(levels) - 1))]
        at, right = at[right >= 0], right[right >= 0]
        names, again = _ranks(level[at].astype(np.int64) << 32 | right)
        at = at[again]
    return levels


def _agreement(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``left`` and ``right`` on agree, forwards or backwards, for left < right."""
    agree = np.zeros(len(left), np.int64)
    moving = np.ones(len(left), bool)
    # The longest factor may fit several times; each shorter one fits at most once after it.
    for level in range(len(levels) - 1, -1, -1):
        size, names = 1 << level, levels[level]
        active = np.flatnonzero(moving)
        while len(active):
            a = left[active] + (agree[active] if step > 0 else 1 - size - agree[active])
            b = right[active] + (agree[active] if step > 0 else 1 - size - agree[active])
            inside = (a >= 0) & (b < len(names))
            same = inside.copy()
            same[inside] = names[a[inside]] == names[b[inside]]
            active = active[same]
            agree[active] += size
            if level < len(levels) - 1:
                break
    return agree


def _proposals(names: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and later places of equal factors, ``nearest`` to ``2 * size`` words apart, one of them first in its progression."""
    at = np.flatnonzero(names >= 0)
    keys = names[at].astype(np.int64) * (len(names) + 2 * size + 1) + at
    keys.sort()
    name, at = np.divmod(keys, len(names) + 2 * size + 1)
    back = np.full(len(at), np.iinfo(np.int64).max)
    back[1:] = np.where(name[1:] == name[:-1], np.diff(at), back[1:])
    # The usual distance of a factor's occurrences; those that follow one at this distance are not first.
    starts = np.flatnonzero(np.diff(name, prepend=-1))
    usual = np.repeat(np.minimum.reduceat(back, starts), np.diff(np.append(starts, len(name)))) if len(name) else back
    is_first = (back != usual) | (back > size)
    firsts = np.flatnonzero(is_first)
    lefts, rights = [], []
    for near, far, mine_left in ((nearest, 2 * size, True), (-2 * size, -nearest, False)):
        low = np.searchsorted(keys, keys[firsts] + near, "left")
        high = np.searchsorted(keys, keys[firsts] + far, "right")
        many = high - low
        others = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
        mine = np.repeat(firsts, many)
        same = name[mine] == name[others]
        mine, others = at[mine[same]], at[others[same]]
        lefts.append(mine if mine_left else others)
        rights.append(others if mine_left else mine)
    return np.concatenate(lefts), np.concatenate(rights)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Runs as rows of start, length and period, by start and then period.

    ``words`` holds a number for each word; equal numbers are equal words.
    """
    levels = factor_names(words)
    found = [np.zeros((0, 3), np.int64)]
    for level in range(LEAST_FACTOR.bit_length() - 1, len(levels)):
        size = 1 << level
        left, right = _proposals(levels[level], size, 1 if size == LEAST_FACTOR else size + 1)
        period = right - left
        before = _agreement(levels, left - 1, right - 1, -1)
        length = before + _agreement(levels, left, right, 1) + period
        long_enough = length >= np.maximum(LEAST_WORDS, 2 * period)
        found.append(np.column_stack([left - before, length, period])[long_enough])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of texts of about GROUP_BYTES."""
    group: list[list[bytes]] = []
    size = 0
    for text in texts:
        raw = (text.as_py() or "").encode()
        group.append(raw.split())  # at ASCII white space only, as these are bytes
        size += len(raw)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _judge(group: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """Runs and collapsed text of each text of a group."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in group for w in text], np.int64)
    sizes = np.array([len(text) for text in group], np.int64)
    ends = np.cumsum(sizes)
    # Words of different texts count as different.
    runs = find_runs(words + np.repeat(np.arange(len(group)), sizes) * len(numbers))
    bounds = np.searchsorted(runs[:, 0], [0, *ends])
    for i, text in enumerate(group):
        own = runs[bounds[i] : bounds[i + 1]] - [ends[i] - sizes[i], 0, 0]
        if len(own):
            dropped = np.zeros(len(text) + 1, np.int64)
            np.add.at(dropped, own[:, 0] + own[:, 2], 1)
            np.add.at(dropped, own[:, 0] + own[:, 1], -1)
            text = [text[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
        yield [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()], b" ".join(text)


def runs_of(text: Column) -> Column:
    """A struct of a text's ``runs`` (start, length, period) and the text ``collapsed`` to the first period of each."""

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def judge(texts: pa.Array) -> pa.Array:
        judged = [one for group in _groups(texts) for one in _judge(group)]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        runs = pa.array([runs for runs, _ in judged], pa.list_(run))
        collapsed = pa.array([text for _, text in judged], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    return judge(text)


def document_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, per row of ``docs`` (doc_id, text)."""
    found = docs.select("doc_id", runs_of(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The greatest length, then the smallest start and period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    found = found.withColumn("best", F.array_max(ranked))
    length, start, period = F.col("best.length"), -F.col("best.before"), -F.col("best.shorter")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
