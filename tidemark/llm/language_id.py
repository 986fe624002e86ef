"""Tell the language of documents by a recurrent network over their bytes.

The network (``byte_gru``) is trained on a bounded sample of labelled
documents. It then reads every byte of every text, in windows, gives each byte
a probability for each language, and a document gets the language with the
highest mean over the bytes of its letters.

Defined results: a text that is null or has no letter is ``und`` with score 0.
Without labelled documents to learn from, all documents are ``und``. Repeated
rows get the same answer, and other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_gru

UNKNOWN = "und"
# Bytes of a window; the network's memory begins anew with each.
WINDOW = 32
# The sample: documents of each language, and windows from random places in each.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 300, 12
HIDDEN, ROUNDS, BATCH = 8, 250, 512
# Windows that go through the network side by side.
_SIDE_BY_SIDE = 2048
_IS_LETTER = np.isin(np.arange(257), [*range(65, 91), *range(97, 123), *range(128, 256)])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: byte_gru.Weights


def windows_of(text: bytes) -> np.ndarray:
    """All bytes of a text as rows of WINDOW bytes, the last one filled up."""
    rows = np.full(-(-len(text) // WINDOW) * WINDOW, byte_gru.PAD, np.int16)
    rows[: len(text)] = np.frombuffer(text, np.uint8)
    return rows.reshape(-1, WINDOW)


def learn_languages(docs: DataFrame, seed: int = 0) -> LanguageModel:
    """Train on up to SAMPLE_DOCUMENTS (about) of each language in ``docs`` (doc_id, text, lang)."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {})
    # Documents in the order of a hash, up to the share that gives the sample its size.
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, SAMPLE_DOCUMENTS / counts[k]))]), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    spots = drawn.select("doc_id", "text", "lang", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS))).alias("spot"))
    place = F.pmod(F.xxhash64("doc_id", "spot"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    excerpts = spots.select("lang", F.substring(F.col("text"), place.cast("int"), F.lit(WINDOW)).alias("excerpt")).toArrow()
    steps = np.full((excerpts.num_rows, WINDOW), byte_gru.PAD, np.int16)
    for row, excerpt in zip(steps, excerpts["excerpt"].to_pylist()):
        raw = excerpt.encode()[:WINDOW]
        row[: len(raw)] = np.frombuffer(raw, np.uint8)
    labels = np.array([languages.index(x) for x in excerpts["lang"].to_pylist()])
    # Each language weighs the same, however few documents it has.
    rng = np.random.default_rng(seed)
    even = np.concatenate([rng.choice(np.flatnonzero(labels == i), SAMPLE_DOCUMENTS * SAMPLE_WINDOWS) for i in np.unique(labels)])
    weights = byte_gru.train(steps[even].T.copy(), labels[even], len(languages), HIDDEN, ROUNDS, BATCH, seed)
    return LanguageModel(languages, weights)


def judge_texts(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and score of each text."""
    answers = [(UNKNOWN, 0.0)] * len(texts)
    known = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
    totals = np.zeros((len(known), len(model.languages)))
    letters = np.zeros(len(known))
    for rows, owners in _filled(known, texts):
        steps = np.ascontiguousarray(rows.T)
        weight = _IS_LETTER[steps].astype(np.float32)
        np.add.at(totals, owners, byte_gru.label_sums(model.weights, steps, weight).T)
        np.add.at(letters, owners, weight.sum(0))
    for at, i in enumerate(known):
        best = int(totals[at].argmax())
        answers[i] = (model.languages[best], float(min(1.0, totals[at, best] / letters[at])))
    return answers


def _filled(known: list[int], texts: list[str | None]):
    """The texts' windows in groups of _SIDE_BY_SIDE, with the text that each belongs to."""
    rows, owners, held = [], [], 0
    for at, i in enumerate(known):
        own = windows_of(texts[i].encode())
        while len(own):
            part, own = own[: _SIDE_BY_SIDE - held], own[_SIDE_BY_SIDE - held :]
            rows.append(part)
            owners.append(np.full(len(part), at))
            held += len(part)
            if held == _SIDE_BY_SIDE:
                yield np.concatenate(rows), np.concatenate(owners)
                rows, owners, held = [], [], 0
    if rows:
        yield np.concatenate(rows), np.concatenate(owners)


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of the language (``lang``) and its mean probability (``score``)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def judge(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for at in range(0, len(column), 500):
            for lang, score in judge_texts(shared.value, column.slice(at, 500).to_pylist()):
                langs.append(lang)
                scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return judge(text)


def is_held_out() -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~is_held_out()))
    judged = docs.select("doc_id", is_held_out().alias("held_out"), language_of(spark, F.col("text"), model).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
