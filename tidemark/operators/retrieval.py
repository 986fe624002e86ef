"""Knowledge-base retrieval: file selection, chunking, TF-IDF and vector search.

Text is tokenised with Spark's regular-expression functions, postings are
built with ``explode``/``groupBy``, so indexing is distributed like any other
aggregation. The scoring of questions is in ``tidemark.operators.word_scores``,
nearest-neighbour search over dense vectors in ``tidemark.operators.nearest``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.joins import broadcast_if_small
from tidemark.operators.nearest import nearest
from tidemark.operators.word_scores import best_chunks

# Accepted knowledge-base file types.
DEFAULT_EXTENSIONS = ("md", "txt", "sql", "yml", "yaml")

# Unicode white space, plus the four ASCII separator controls that Unicode
# text processing also treats as white space.
WHITE_SPACE = r"\s\x1c-\x1f"
WORD_PATTERN = rf"(?U)[^{WHITE_SPACE}]+"
BLANK_PATTERN = rf"(?U)^[{WHITE_SPACE}]*$"
# Index terms: runs of two or more letters, digits or underscores.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}_]{2,}"

# Inverted-file cells of approximate vector search: at most this many k-means
# centres, trained for a fixed number of passes over the index.
MAX_CELLS = 1024
KMEANS_ITERATIONS = 10
# Largest set of terms broadcast for TF-IDF weights and search.
MAX_BROADCAST_TERMS = 2_000_000


def read_documents(files: DataFrame, extensions: Sequence[str] = DEFAULT_EXTENSIONS) -> DataFrame:
    """Files whose extension (after the last '.') is accepted, compared case-insensitively.

    NULL text becomes the empty string; files with equal text all stay.
    """
    ext = F.lower(F.substring_index("source", ".", -1))
    accepted = F.col("source").contains(".") & ext.isin(*[e.lower() for e in extensions])
    return files.where(accepted).select("source", F.coalesce("text", F.lit("")).alias("text"))


def chunk_documents(docs: DataFrame, chunk_size: int = 100, overlap: int = 10) -> DataFrame:
    """Overlapping word windows ``source, chunk, text``, numbered from 0.

    Windows start every ``chunk_size - overlap`` words, up to and including
    offset ``max(n - overlap - 1, 0)``; a document without words has none.
    The window texts are built inside one array expression and only they
    are exploded, so a long document is not copied into every window row
    (the work stays linear in its length).
    """
    step = chunk_size - overlap
    words = docs.select("source", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("w"))
    n = F.size("w")
    starts = F.sequence(F.lit(0), F.greatest(n - overlap - 1, F.lit(0)), F.lit(step))
    texts = F.transform(starts, lambda s: F.array_join(F.slice(F.col("w"), s + 1, F.lit(chunk_size)), " "))
    windows = words.where(n > 0).select("source", F.posexplode(texts).alias("chunk", "text"))
    return windows.select("source", F.col("chunk").cast("int").alias("chunk"), "text")


def tokens(text_col: str = "text"):
    """Lower-cased index terms of a text column, as an array (repeats kept)."""
    return F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0)


def term_counts(df: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``*keys, term, tf`` - occurrences of each term per row."""
    exploded = df.select(*keys, F.explode(tokens(text_col)).alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def _chunk_terms(chunks: DataFrame) -> DataFrame:
    """``source, chunk, term, tf`` - occurrences of each term per chunk.

    The chunks are dealt out before they are cut into terms. Everything that is
    then summed up per chunk stays in place, so that the texts move once and the
    terms, which take several times their size, do not.
    """
    return term_counts(chunks.repartition("source", "chunk"), ["source", "chunk"])


def vocabulary(chunks: DataFrame) -> DataFrame:
    """``term, df, idf`` with ``idf = ln((1 + N) / (1 + df)) + 1`` over ``N`` chunks.

    ``N`` counts every chunk, including chunks without terms; it is one
    scalar aggregate.
    """
    n_chunks = chunks.count()
    per_term = _chunk_terms(chunks).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0 + n_chunks)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return per_term.select("term", "df", idf.alias("idf"))


def _unit_weights(tf: DataFrame, vocab: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unit-length TF-IDF weights per ``keys``.

    The vocabulary (one row per term) is broadcast when its counted size
    allows, so the term counts of a very common term are not all shuffled
    into one task; the norm is a window over one chunk's (or question's)
    few terms.
    """
    idf = broadcast_if_small(vocab.select("term", "idf"), MAX_BROADCAST_TERMS)
    raw = tf.join(idf, "term").select(*keys, "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, "term", (F.col("raw") / norm).alias("weight")).where(F.col("weight") > 0)


def tfidf_index(chunks: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Postings ``term, source, chunk, weight``: TF-IDF weights, unit length per chunk."""
    vocab = vocabulary(chunks) if vocab is None else vocab
    weights = _unit_weights(_chunk_terms(chunks), vocab, ["source", "chunk"])
    return weights.select("term", "source", "chunk", "weight")


def with_words(questions: DataFrame) -> DataFrame:
    """``questions`` with their terms in alphabetical order as ``words``; questions of equal words share their hits."""
    return questions.withColumn("words", F.array_join(F.array_sort(tokens("question")), " "))


def search_words(postings: DataFrame, vocab: DataFrame, asked: DataFrame, k: int = 4) -> DataFrame:
    """``words, rank, source, chunk, score``: top ``k`` chunks by cosine of TF-IDF weights for all ``words`` of ``asked``.

    Equal words are scored once. Only postings of words that are asked for
    take part. Scores are ranked after rounding to 6 decimals, ties by source
    then chunk.
    """
    different = asked.where(F.col("words").isNotNull()).select("words").distinct()
    weights = _unit_weights(term_counts(different, ["words"], "words"), vocab, ["words"])
    sought = broadcast_if_small(weights.select("term").distinct(), MAX_BROADCAST_TERMS)
    found = best_chunks(postings.join(sought, "term", "left_semi"), weights, k)
    order = Window.partitionBy("words").orderBy(F.round("score", 6).desc(), "source", "chunk")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("words", F.col("rank").cast("int").alias("rank"), "source", "chunk", "score")


def tfidf_search(postings: DataFrame, vocab: DataFrame, questions: DataFrame, k: int = 4) -> DataFrame:
    """Top ``k`` chunks per question, found as in ``search_words``."""
    asked = with_words(questions).select("question_id", "words")
    return asked.join(search_words(postings, vocab, asked, k), "words").select("question_id", "rank", "source", "chunk", "score")


def embed_chunks(
    chunks: DataFrame,
    encoder: Callable[[list[str]], Sequence[Sequence[float]]] | None = None,
    num_features: int = 256,
) -> DataFrame:
    """``source, chunk, text, embedding`` with a unit-length ``array<float>`` per chunk.

    With ``encoder`` (a function from a list of texts to a list of vectors,
    such as a sentence-embedding model) the texts are encoded in Arrow
    batches. Without one, term counts hashed into ``num_features`` buckets
    are L2-normalised; the stored vector is dense, so the bucket count is
    kept small.
    """
    if encoder is not None:
        @F.pandas_udf("array<float>")
        def encode(texts: pd.Series) -> pd.Series:
            vectors = np.asarray(encoder(texts.fillna("").tolist()), dtype=np.float32)
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            vectors = vectors / np.where(norms == 0, 1, norms)
            return pd.Series(list(vectors))

        return chunks.select("source", "chunk", "text", encode("text").alias("embedding"))
    tokenised = chunks.withColumn("terms", tokens("text"))
    hashed = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features).transform(tokenised)
    unit = Normalizer(inputCol="tf", outputCol="unit", p=2.0).transform(hashed)
    return unit.select("source", "chunk", "text", vector_to_array("unit", "float32").alias("embedding"))


def valid_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Rows whose vector is present and holds no NULL or NaN."""
    bad = F.exists(F.col(vec_col), lambda x: x.isNull() | F.isnan(x))
    return df.where(F.col(vec_col).isNotNull() & ~bad).select(id_col, vec_col)


def vector_search(index: DataFrame, questions: DataFrame, k: int = 4, id_col: str = "vec_id",
                  vec_col: str = "embedding") -> DataFrame:
    """Exact ``k`` nearest index vectors per question by Euclidean distance.

    Ranks compare distances rounded to 6 decimals, ties by id. Index rows whose
    length differs from a question's are skipped for that question.
    """
    vectors = valid_vectors(index, id_col, vec_col).withColumnRenamed(vec_col, "vector")
    asked = valid_vectors(questions, id_col, vec_col).select(F.col(id_col).alias("question_vec_id"), F.col(vec_col).alias("vector"))
    return nearest(vectors, asked, k, [id_col], "question_vec_id")


def _exact_distances(pairs: DataFrame, questions: DataFrame, index: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Recompute the distance of each candidate pair with Spark's own arithmetic."""
    qv = questions.select(F.col(id_col).alias("question_vec_id"), F.col(vec_col).alias("qv"))
    iv = index.select(id_col, F.col(vec_col).alias("iv"))
    joined = pairs.select("question_vec_id", id_col).join(qv, "question_vec_id").join(iv, id_col)
    sq = F.aggregate(
        F.zip_with("qv", "iv", lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double"))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return joined.select("question_vec_id", id_col, F.sqrt(sq).alias("distance"))


def _rank(pairs: DataFrame, k: int, id_col: str) -> DataFrame:
    order = Window.partitionBy("question_vec_id").orderBy(F.round("distance", 6), id_col)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("question_vec_id", F.col("rank").cast("int").alias("rank"), id_col, "distance")


def approx_vector_search(
    index: DataFrame,
    questions: DataFrame,
    k: int = 4,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    cells: int | None = None,
    probes: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Approximate ``k`` nearest neighbours through an inverted file of k-means cells.

    Index vectors are clustered with MLlib k-means (about sqrt(n) cells, at
    most ``MAX_CELLS`` so training stays linear in the index size);
    each question is compared exactly with the vectors of its ``probes``
    nearest cells only (by default half of the cells: embeddings spread
    evenly over the sphere need that many for about 90% recall). Returned
    distances are exact. A question always probes its own nearest cells, so
    every valid question gets rows. Vectors of another length than a
    question's are skipped for it.
    """
    idx = valid_vectors(index, id_col, vec_col)
    q = valid_vectors(questions, id_col, vec_col)
    lengths = [r[0] for r in q.select(F.size(vec_col)).distinct().collect()]
    if len(lengths) > 1:
        alike = [q.where(F.size(vec_col) == n) for n in lengths]
        found = [approx_vector_search(idx, some, k, id_col, vec_col, cells, probes, seed) for some in alike]
        return reduce(DataFrame.unionByName, found)
    idx = idx.where(F.size(vec_col).isin(lengths))
    n = idx.count()
    if n == 0:
        return _rank(q.select(F.col(id_col).alias("question_vec_id"), F.lit(None).cast("bigint").alias(id_col),
                              F.lit(None).cast("double").alias("distance")).where(F.lit(False)), k, id_col)
    n_cells = cells or min(MAX_CELLS, max(1, int(round(n ** 0.5))))
    vec = idx.select(id_col, vec_col, array_to_vector(vec_col).alias("features"))
    model = KMeans(k=n_cells, seed=seed, maxIter=KMEANS_ITERATIONS, featuresCol="features", predictionCol="cell").fit(vec)
    centres = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    assigned = model.transform(vec).select(id_col, vec_col, "cell")
    centre_b = index.sparkSession.sparkContext.broadcast(centres)
    n_probe = min(probes or -(-len(centres) // 2), len(centres))

    @F.pandas_udf("array<int>")
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        c = centre_b.value
        out = []
        for v in vectors:
            x = np.asarray(v, dtype=np.float64)
            if len(x) != c.shape[1]:
                out.append([])
                continue
            d = ((c - x) ** 2).sum(1)
            out.append(np.argsort(d, kind="stable")[:n_probe].astype(np.int32).tolist())
        return pd.Series(out)

    probes_df = q.select(F.col(id_col).alias("question_vec_id"), F.explode(nearest_cells(vec_col)).alias("cell"))
    pairs = probes_df.join(assigned.select(id_col, "cell"), "cell").select("question_vec_id", id_col)
    exact = _exact_distances(pairs, q, idx, id_col, vec_col).where(F.col("distance").isNotNull())
    return _rank(exact, k, id_col)
