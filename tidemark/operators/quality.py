"""Declarative data checks: not-null, unique and source freshness."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import ntz_lit

log = logging.getLogger(__name__)

NOT_NULL, UNIQUE = "not_null", "unique"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; the check passes when there are none."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Non-NULL values (or value combinations) found in more than one row, with counts."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def null_failures(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, failures`` for several not-null checks in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("failures")) for i, c in enumerate(columns)]
    )
    return counts.select(F.lit(table).alias("table_name"), F.explode(entries).alias("e")).select(
        "table_name", "e.column_name", "e.failures"
    )


def repeated_values(table: str, df: DataFrame, column: str) -> DataFrame:
    """``table_name, column_name, value, occurrences`` for each repeated non-NULL value."""
    return check_unique(df, column).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        "occurrences",
    )


def unique_failures(table: str, df: DataFrame, column: str) -> DataFrame:
    """``table_name, column_name, failures``: number of distinct repeated values."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures"
    )


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Run ``(table, column, rule)`` checks; ``table_name, column_name, rule, failures, passed``.

    All not-null checks of one table share one aggregate; each unique check
    is one grouped count.
    """
    frames = []
    by_table: dict[str, list[str]] = {}
    for table, column, rule in rules:
        if rule == NOT_NULL:
            by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        frames.append(null_failures(table, tables[table], columns).withColumn("rule", F.lit(NOT_NULL)))
    for table, column, rule in rules:
        if rule == UNIQUE:
            frames.append(unique_failures(table, tables[table], column).withColumn("rule", F.lit(UNIQUE)))
    return _union(frames).select(
        "table_name", "column_name", "rule", "failures", (F.col("failures") == 0).alias("passed")
    )


def source_freshness(
    df: DataFrame,
    loaded_at: str,
    as_of: dt.datetime,
    table_name: str,
    warn_hours: float = 24.0,
    error_hours: float = 48.0,
) -> DataFrame:
    """``pass``, ``warn`` or ``error`` by the age of the newest ``loaded_at`` at ``as_of``."""
    newest = df.agg(F.max(F.col(loaded_at).cast("timestamp_ntz")).alias("max_loaded_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ntz_lit(as_of))
    age = (micros.cast("double") / F.lit(3_600_000_000.0)).alias("age_hours")
    status = (
        F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > error_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select(F.lit(table_name).alias("table_name"), "max_loaded_at", age).select(
        "table_name", "max_loaded_at", "age_hours", status.alias("status")
    )


VERIFY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("sample_rows", T.IntegerType()),
    ]
)


def verify_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], sample: int = 5
) -> DataFrame:
    """Row count and a few sample rows of each table; failures are reported, not raised.

    ``builders`` maps a table name to a function returning its DataFrame. A
    table that cannot be built, read or counted gets ``readable`` false and
    NULL counts. Only the count and at most ``sample`` rows per table reach
    the driver, which logs them.
    """
    rows = []
    for name, build in builders.items():
        df = None
        try:
            # Kept while it is counted and sampled, so the table is built once.
            df = build().persist()
            count = df.count()
            shown = df.take(sample)
            for row in shown:
                log.info("%s: %s", name, row.asDict())
            rows.append((name, True, count, len(shown)))
        except Exception as error:
            log.warning("%s cannot be read: %s", name, error)
            rows.append((name, False, None, None))
        finally:
            if df is not None:
                df.unpersist()
    return spark.createDataFrame(rows, VERIFY_SCHEMA)
