"""Small file-system helpers over the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (file or folder) exists."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Entries of a folder, oldest first."""
    fs, p, _ = _fs(spark, path)
    return [s.getPath().toString() for s in sorted(fs.listStatus(p), key=lambda s: s.getModificationTime())]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file (one line of text)."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The first line of a marker file written by ``write_marker``."""
    fs, p, jvm = _fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created earlier in the same run.

    Only for scratch output the job itself wrote; never for paths that came
    from arguments, settings or the data.
    """
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
