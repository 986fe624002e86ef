"""Knowledge-base indexing and question answering jobs.

The word index is three tables in the marts layer: ``kb_chunks`` (word
windows), ``kb_postings`` (TF-IDF weights) and ``kb_vocabulary`` (document
frequency and idf per term). The vector index is ``kb_embeddings``. Jobs that
answer questions search the stored indexes and build them again only when the
knowledge base has changed. Asked questions are appended to ``query_log``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import assistant, retrieval, vector_index
from tidemark.plans.inputs import Inputs
from tidemark.sources.files import exists, read_marker, write_marker
from tidemark.sources.warehouse import Warehouse

CHUNKS, POSTINGS, VOCABULARY, EMBEDDINGS, QUERY_LOG = (
    "kb_chunks", "kb_postings", "kb_vocabulary", "kb_embeddings", "query_log"
)
# Beside an index, tells the state of the files that it was built from.
INDEXED_FILE = "_indexed_files"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.read_documents(Inputs(spark, data_dir).raw("doc_files"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knowledge-base files of accepted text types."""
    return _documents(spark, data_dir)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the accepted files into word windows and store the chunk table."""
    chunks = retrieval.chunk_documents(_documents(spark, data_dir))
    return Warehouse(spark).publish_table(chunks, CHUNKS, comment="Overlapping word windows of knowledge-base files.")


def _index(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build and store chunks, vocabulary and postings; return the stored tables."""
    wh = Warehouse(spark)
    write_marker(spark, f"{wh.path(POSTINGS)}/{INDEXED_FILE}")
    chunks = chunk_documents(spark, data_dir)
    vocab = wh.publish_table(retrieval.vocabulary(chunks), VOCABULARY, comment="Chunk frequency and idf per term.")
    postings = wh.publish_table(retrieval.tfidf_index(chunks, vocab), POSTINGS, comment="Unit TF-IDF weights per chunk.")
    return chunks, vocab, postings


def _state(docs: DataFrame) -> str:
    """A short text that changes when any file of the knowledge base does."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "source", "text").cast("decimal(38,0)")) for seed in (1, 2)]
    return " ".join(str(value) for value in docs.agg(F.count(F.lit(1)), *sums).first())


def _is_current(spark: SparkSession, index: str, state: str) -> bool:
    marker = f"{Warehouse(spark).path(index)}/{INDEXED_FILE}"
    return exists(spark, marker) and read_marker(spark, marker) == state


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the TF-IDF postings of every chunk."""
    return _index(spark, data_dir)[2]


def build_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the knowledge base; one row per accepted file with chunk and term counts."""
    chunks, _, postings = _index(spark, data_dir)
    per_source = chunks.groupBy("source").agg(F.count(F.lit(1)).cast("int").alias("chunks"))
    terms = postings.groupBy("source").agg(F.countDistinct("term").alias("terms"))
    return (
        _documents(spark, data_dir)
        .select("source")
        .join(per_source, "source", "left")
        .join(terms, "source", "left")
        .select(
            "source",
            F.coalesce("chunks", F.lit(0)).cast("int").alias("chunks"),
            F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"),
        )
    )


def stored_index(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Chunks, vocabulary and postings as last stored by an indexing run."""
    wh = Warehouse(spark)
    return wh.read(CHUNKS), wh.read(VOCABULARY), wh.read(POSTINGS)


def _word_index(spark: SparkSession, data_dir: str, rebuild_index: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored word index, as in ``stored_index``; ``rebuild_index=False`` takes it as it is, however old."""
    if rebuild_index and not _is_current(spark, POSTINGS, state := _state(_documents(spark, data_dir))):
        _index(spark, data_dir)
        write_marker(spark, f"{Warehouse(spark).path(POSTINGS)}/{INDEXED_FILE}", state)
    return stored_index(spark)


def _hits(spark: SparkSession, data_dir: str, questions: DataFrame, k: int = 4) -> DataFrame:
    """Hits of every question in the word index."""
    _, vocab, postings = _word_index(spark, data_dir)
    return retrieval.tfidf_search(postings, vocab, questions, k)


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top four chunks per question by TF-IDF cosine."""
    questions = Inputs(spark, data_dir).raw("questions")
    return _hits(spark, data_dir, questions)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation prompt per question from its retrieved chunks."""
    questions = retrieval.with_words(Inputs(spark, data_dir).raw("questions"))
    chunks, vocab, postings = _word_index(spark, data_dir)
    return assistant.build_prompts(questions, retrieval.search_words(postings, vocab, questions), chunks, key="words")


def extractive_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that return the retrieved chunks verbatim."""
    questions = retrieval.with_words(Inputs(spark, data_dir).raw("questions"))
    chunks, vocab, postings = _word_index(spark, data_dir)
    return assistant.extractive_answers(questions, retrieval.search_words(postings, vocab, questions), chunks, key="words")


def screen_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe or unsafe mark per question by the disallowed patterns."""
    return assistant.screen_questions(Inputs(spark, data_dir).raw("questions"))


def answer_batch(
    spark: SparkSession,
    data_dir: str,
    generator: Callable[..., Sequence[str]] | None = None,
    k: int = 4,
    rebuild_index: bool = True,
) -> DataFrame:
    """Screen, retrieve, answer and log a batch of questions.

    Only safe questions reach retrieval. Every question's outcome is
    appended to the query log; the answers are returned. With
    ``rebuild_index=False`` the index stored by the last indexing run is
    searched even if the files have changed since.
    """
    questions = retrieval.with_words(Inputs(spark, data_dir).raw("questions"))
    chunks, vocab, postings = _word_index(spark, data_dir, rebuild_index)
    hits = retrieval.search_words(postings, vocab, _safe(questions), k)
    return _store_answers(spark, questions, assistant.answer_questions(questions, hits, chunks, generator, key="words"))


def _safe(questions: DataFrame) -> DataFrame:
    return questions.where(assistant.screen(F.col("question"))["is_safe"])


def _store_answers(spark: SparkSession, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Store a batch of answers and append each question's outcome to the query log."""
    stored = Warehouse(spark).publish_table(answers, "answer_batch", comment="Answers of the latest batch.")
    Warehouse(spark).append(assistant.query_log(stored, questions), QUERY_LOG)
    return stored


def answer_question_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question (extractive) and append the outcomes to the query log."""
    return answer_batch(spark, data_dir)


def query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records of one answered batch (also appended to the stored query log)."""
    questions = Inputs(spark, data_dir).raw("questions")
    return assistant.query_log(answer_batch(spark, data_dir), questions)


def store_vectors(spark: SparkSession, index: DataFrame, state: str) -> DataFrame:
    """Replace the stored vector index."""
    stored = Warehouse(spark).publish_table(index, EMBEDDINGS, comment="Vectors of knowledge-base chunks.")
    write_marker(spark, f"{Warehouse(spark).path(EMBEDDINGS)}/{INDEXED_FILE}", state)
    return stored


def embed_chunks(spark: SparkSession, data_dir: str, encoder: vector_index.Encoder | None = None) -> DataFrame:
    """Encode every chunk (by hashed terms unless an encoder is given) and store the vector index."""
    docs = _documents(spark, data_dir)
    return store_vectors(spark, vector_index.build_index(docs, encoder), _vector_state(docs, encoder))


def _vector_state(docs: DataFrame, encoder: vector_index.Encoder | None) -> str:
    """The files' state and the encoder's name, as vectors of two encoders cannot be compared."""
    return f"{_state(docs)} {'terms' if encoder is None else getattr(encoder, '__qualname__', type(encoder).__qualname__)}"


def current_vectors(spark: SparkSession, data_dir: str, encoder: vector_index.Encoder | None = None) -> DataFrame:
    """The stored vector index, built first if the knowledge base has changed since."""
    if _is_current(spark, EMBEDDINGS, _vector_state(_documents(spark, data_dir), encoder)):
        return Warehouse(spark).read(EMBEDDINGS)
    return embed_chunks(spark, data_dir, encoder)


def answer_from_vector_index(spark: SparkSession, data_dir: str, encoder: vector_index.Encoder | None = None, k: int = 4) -> DataFrame:
    """Answer every safe question from the chunks whose vectors are nearest, and log each outcome."""
    index, questions = current_vectors(spark, data_dir, encoder), Inputs(spark, data_dir).raw("questions")
    hits = vector_index.search(index, _safe(questions), k, encoder)
    return _store_answers(spark, questions, assistant.answer_questions(questions, hits, index))


def update_vector_index(spark: SparkSession, docs: DataFrame, encoder: vector_index.Encoder | None = None) -> DataFrame:
    """Bring the stored vector index up to date with the accepted files ``docs`` (source, text), encoding only what changed.

    One row for each entry, with ``is_new`` for those encoded now.
    """
    updated = vector_index.update_index(Warehouse(spark).read(EMBEDDINGS).drop("is_new"), docs, encoder)
    return store_vectors(spark, updated, _vector_state(docs, encoder)).select("source", "chunk", "text", "is_new")


def hybrid_search(spark: SparkSession, data_dir: str, k: int = 4, depth: int = 20) -> DataFrame:
    """Top chunks per question by the joint ranking of word search and vector search."""
    questions = Inputs(spark, data_dir).raw("questions")
    by_words = _hits(spark, data_dir, questions, depth)
    by_vectors = vector_index.search(current_vectors(spark, data_dir), questions, depth)
    return vector_index.joint_ranking(by_words, by_vectors, k)


def _vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    index = Inputs(spark, data_dir).raw("embeddings").select("vec_id", "embedding")
    return index, index.where(F.col("vec_id") < 10)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact four nearest stored vectors per question vector."""
    index, questions = _vectors(spark, data_dir)
    return retrieval.vector_search(index, questions)


def approx_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate four nearest stored vectors per question vector."""
    index, questions = _vectors(spark, data_dir)
    return retrieval.approx_vector_search(index, questions)
