"""Knowledge-base files read straight from folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.retrieval import DEFAULT_EXTENSIONS, read_documents


def read_text_files(
    spark: SparkSession,
    folders: str | Sequence[str],
    extensions: Sequence[str] = DEFAULT_EXTENSIONS,
) -> DataFrame:
    """``source, text`` for every accepted text file under ``folders`` (searched recursively).

    Each file is one row (whole text); ``source`` is the file's full path.
    Spark's file listing skips names starting with ``_`` or ``.``, as it
    does for any data source. The extension test is the one of
    ``read_documents``: the part after the last '.' of the name, compared
    case-insensitively.
    """
    paths = [folders] if isinstance(folders, str) else list(folders)
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(paths, wholetext=True)
        .select(F.col("_metadata.file_path").alias("source"), F.col("value").alias("text"))
    )
    return read_documents(files, extensions)
