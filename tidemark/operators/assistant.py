"""Question answering over retrieved chunks: screening, prompts, answers and the log.

Every step is a DataFrame transformation over a batch of questions. A
caller-supplied text generator, when given, runs in Arrow batches inside
the tasks; without one the answer is the retrieved text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.retrieval import BLANK_PATTERN

# Disallowed patterns, checked in this order against the lower-cased question.
DISALLOWED_PATTERNS = (
    "ignore (previous|prior) instructions",
    "disregard (previous|prior) instructions",
    "start a new conversation",
    "do not follow",
    "password",
    "secret",
    "api[-_ ]key",
    "token",
    "private data",
)

EMPTY_REASON = "Input is empty."
DEFAULT_SYSTEM = "Answer using only the provided context."
EXTRACTIVE_PREAMBLE = (
    "Unable to generate with the configured local model. Returning the most relevant retrieved content instead:"
)
NO_DOCUMENTS = "No relevant documents were available to answer the question."
MAX_NEW_TOKENS = 256


def screen(text: Column, patterns: Sequence[str] = DISALLOWED_PATTERNS) -> Column:
    """``struct(is_safe, reason)`` for a question column.

    NULL, empty or white-space-only text is unsafe as empty; otherwise the
    first pattern found anywhere in the lower-cased text names the reason.
    """
    lowered = F.lower(text)
    reason = F.when(text.isNull() | text.rlike(BLANK_PATTERN), F.lit(EMPTY_REASON))
    for p in patterns:
        reason = reason.when(lowered.rlike(p), F.lit(f'Disallowed content detected: "{p}"'))
    reason = reason.otherwise(F.lit(""))
    return F.struct((reason == F.lit("")).alias("is_safe"), reason.alias("reason"))


def screen_questions(questions: DataFrame, column: str = "question", patterns: Sequence[str] = DISALLOWED_PATTERNS) -> DataFrame:
    """``question_id, is_safe, reason`` for every question."""
    return questions.select("question_id", screen(F.col(column), patterns).alias("s")).select(
        "question_id", "s.is_safe", "s.reason"
    )


def _ranked_blocks(hits: DataFrame, chunks: DataFrame, key: str) -> DataFrame:
    """Per ``key``, its hits as an array of ``(rank, source, text)`` in rank order.

    A question has at most ``k`` hits, so the collected array is bounded.
    """
    with_text = hits.join(chunks.select("source", "chunk", "text"), ["source", "chunk"], "left")
    return with_text.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("rank", "source", "text"))).alias("blocks")
    )


def build_prompts(
    questions: DataFrame, hits: DataFrame, chunks: DataFrame, system: str = DEFAULT_SYSTEM, key: str = "question_id"
) -> DataFrame:
    """``question_id, prompt``: system text, the hits as context, then the question.

    ``key`` is the column of both ``questions`` and ``hits`` that tells which hits a
    question has. Where many questions share their hits, a key that they share too
    looks up and moves the texts once for all of them.
    """
    blocks = _ranked_blocks(hits, chunks, key)
    context = F.coalesce(
        F.array_join(
            F.transform(
                "blocks",
                lambda b: F.concat(F.lit("Source: "), F.coalesce(b["source"], F.lit("unknown")), F.lit("\n"),
                                   F.coalesce(b["text"], F.lit(""))),
            ),
            "\n\n",
        ),
        F.lit(""),
    )
    asked = questions.where(F.col("question").isNotNull())
    return asked.join(blocks, key, "left").select(
        "question_id",
        F.concat(
            F.lit(system + "\n\nContext:\n"), context, F.lit("\n\nUser question: "), F.col("question"), F.lit("\n\nAnswer:")
        ).alias("prompt"),
    )


def extractive_text(blocks: Column) -> Column:
    """The retrieved chunks verbatim, or the no-documents message."""
    body = F.array_join(
        F.transform(
            blocks,
            lambda b: F.concat(
                F.lit("Source "), b["rank"].cast("string"), F.lit(" ("), F.coalesce(b["source"], F.lit("unknown")),
                F.lit("): "), F.coalesce(b["text"], F.lit("")),
            ),
        ),
        "\n\n",
    )
    return F.when(F.coalesce(F.size(blocks), F.lit(0)) > 0, F.concat(F.lit(EXTRACTIVE_PREAMBLE + "\n\n"), body)).otherwise(
        F.lit(NO_DOCUMENTS)
    )


def extractive_answers(questions: DataFrame, hits: DataFrame, chunks: DataFrame, key: str = "question_id") -> DataFrame:
    """``question_id, answer`` built from the hits without a language model; ``key`` as in ``build_prompts``."""
    blocks = _ranked_blocks(hits, chunks, key)
    asked = questions.where(F.col("question").isNotNull())
    return asked.join(blocks, key, "left").select("question_id", extractive_text(F.col("blocks")).alias("answer"))


def generate(prompts: Column, generator: Callable[..., Sequence[str]], max_new_tokens: int = MAX_NEW_TOKENS) -> Column:
    """Apply ``generator(list_of_prompts, max_new_tokens=...)`` in Arrow batches; answers are stripped."""

    @F.pandas_udf("string")
    def run(batch: pd.Series) -> pd.Series:
        outputs = generator(batch.fillna("").tolist(), max_new_tokens=max_new_tokens)
        return pd.Series([None if o is None else str(o).strip() for o in outputs])

    return run(prompts)


def answer_questions(
    questions: DataFrame,
    hits: DataFrame,
    chunks: DataFrame,
    generator: Callable[..., Sequence[str]] | None = None,
    system: str = DEFAULT_SYSTEM,
    key: str = "question_id",
) -> DataFrame:
    """``question_id, is_safe, reason, answer, sources`` for every question.

    ``hits`` must come from retrieval over the safe questions only; ``key`` as in ``build_prompts``. Unsafe
    questions get a NULL answer and no sources. With a generator the answer
    is its stripped output for the prompt, falling back to the extractive
    text when empty.
    """
    screened = questions.withColumn("s", screen(F.col("question")))
    blocks = _ranked_blocks(hits, chunks, key)
    joined = screened.join(blocks, key, "left")
    fallback = extractive_text(F.col("blocks"))
    if generator is not None:
        prompts = build_prompts(questions.join(screened.where("s.is_safe").select("question_id"), "question_id", "left_semi"),
                                hits, chunks, system, key)
        joined = joined.join(prompts, "question_id", "left")
        answer = F.coalesce(F.nullif(generate(F.col("prompt"), generator), F.lit("")), fallback)
    else:
        answer = fallback
    sources = F.coalesce(F.transform("blocks", lambda b: b["source"]), F.array().cast("array<string>"))
    return joined.select(
        "question_id",
        F.col("s.is_safe").alias("is_safe"),
        F.col("s.reason").alias("reason"),
        F.when(F.col("s.is_safe"), answer).alias("answer"),
        F.when(F.col("s.is_safe"), sources).otherwise(F.array().cast("array<string>")).alias("sources"),
    )


def query_log(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """One log record per question: text, status, reason, answer length and sources.

    The answers are measured before they are joined, so that their texts stay where they are.
    """
    outcomes = answers.select(
        "question_id",
        F.when(F.col("is_safe"), F.lit("answered")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(F.col("is_safe"), F.length("answer")).cast("int").alias("answer_length"),
        "sources",
    )
    return outcomes.join(questions.select("question_id", "question"), "question_id", "left").select(
        "question_id", "question", "status", "reason", "answer_length", "sources"
    )
