"""Table profiling: shape, NULL counts, distinct counts and candidate keys.

Every per-column statistic of a table comes out of one aggregate over that
table (one scan), then is unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_shape(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count, column names and types of each table."""
    frames = []
    for name, df in tables.items():
        names = [f.name for f in df.schema.fields]
        types = [f.dataType.simpleString() for f in df.schema.fields]
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(names)).cast("int").alias("column_count"),
                F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("column_names"),
                F.array(*[F.lit(t) for t in types]).cast("array<string>").alias("column_types"),
            )
        )
    return _union(frames)


def profile_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: type, rows, NULLs and, for text, the characters of all values."""
    frames = []
    for name, df in tables.items():
        counts = [F.count(F.lit(1)).alias("rows")]
        for i, field in enumerate(df.schema.fields):
            is_text = isinstance(field.dataType, T.StringType)
            characters = F.coalesce(F.sum(F.length(field.name)), F.lit(0)) if is_text else F.lit(None)
            counts.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    F.count_if(F.col(field.name).isNull()).alias("null_count"),
                    characters.cast("bigint").alias("characters"),
                ).alias(f"c{i}")
            )
        columns = F.explode(F.array(*[f"c{i}" for i in range(len(df.columns))])).alias("c")
        frames.append(
            df.agg(*counts)
            .select("rows", columns)
            .select(F.lit(name).alias("table_name"), "c.column_name", "c.data_type", F.col("rows").alias("row_count"), "c.null_count", "c.characters")
        )
    return _union(frames)


def _estimated_distinct(df: DataFrame, column: str, precision: int) -> Column:
    """Distinct values by a sketch of ``2 ** precision`` registers."""
    is_float = isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))
    # Adding zero makes -0.0 equal to 0.0; the letter keeps empty strings, which sketches pass over.
    value = F.col(column) + F.lit(0.0) if is_float else F.col(column)
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), value.cast("string")), precision))


def column_profile(name: str, df: DataFrame, exact_distinct: bool = True, precision: int = 14) -> DataFrame:
    """One row per column: ordinal, type, row count, NULL count and distinct count.

    Distinct counts are exact (``count(DISTINCT)``) or HyperLogLog estimates
    with a standard error of about ``1.04 / sqrt(2 ** precision)``.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if exact_distinct:
            aggs.append(F.countDistinct(F.col(c)).alias(f"d{i}"))
        else:
            aggs.append(_estimated_distinct(df, c, precision).alias(f"d{i}"))
    stats = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"d{i}").cast("bigint").alias("distinct_count"),
            )
            for i, (c, f) in enumerate(zip(cols, df.schema.fields))
        ]
    )
    return stats.select(F.col("__rows").alias("row_count"), F.explode(entries).alias("e")).select(
        F.lit(name).alias("table_name"),
        "e.column_name",
        F.col("e.ordinal").cast("int").alias("ordinal"),
        "e.data_type",
        "row_count",
        "e.null_count",
        "e.distinct_count",
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact column profile of every table, with the candidate-key flag."""
    prof = _union([column_profile(n, df) for n, df in tables.items()])
    return prof.withColumn("is_candidate_key", F.col("distinct_count") == F.col("row_count"))


def profile_nulls(tables: Mapping[str, DataFrame], top: int = 5) -> DataFrame:
    """The ``top`` columns with most NULLs per table; ties by file position."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"), F.col(f"n{i}").cast("bigint").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
        frames.append(counts.select(F.lit(name).alias("table_name"), F.explode(entries).alias("e")))
    long = _union(frames).select("table_name", "e.column_name", "e.ordinal", "e.null_count")
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(F.col("null_count").desc(), "ordinal"))
    return long.select("table_name", rank.cast("int").alias("rank"), "column_name", "null_count").where(
        F.col("rank") <= top
    )


def profile_candidate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns whose exact distinct non-NULL count equals the row count."""
    prof = _union([column_profile(n, df) for n, df in tables.items()])
    return prof.where(F.col("distinct_count") == F.col("row_count")).select("table_name", "column_name")


def approx_distinct_profile(tables: Mapping[str, DataFrame], precision: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates per column, with exact row counts."""
    prof = _union([column_profile(n, df, exact_distinct=False, precision=precision) for n, df in tables.items()])
    return prof.select("table_name", "column_name", "row_count", F.col("distinct_count").alias("approx_distinct"))
