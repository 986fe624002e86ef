"""Incremental maintenance: newest-version merge, high-water marks and keyed upserts.

Plain Parquet tables have no MERGE, so an upsert rewrites only the
partitions it touches. The new content of those partitions is first
written in full to a pending folder under ``spark.checkpoint.dir`` (which
also cuts the lineage back to the table being rewritten), then swapped in
with a dynamic partition overwrite, and the pending folder is removed. A
pending folder that was written but never marked applied - the run died
mid-swap - is re-applied by the next upsert on the same table, so the
rewrite is completed, not lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ntz_lit
from tidemark.functions.joins import broadcast_if_small
from tidemark.operators.staging import ORDER_COLUMNS
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.files import exists, list_folder, read_marker, remove_own_folder, write_marker

PARTITION_COLUMN = "purchase_month"
# Lists the partition folders that a pending rewrite leaves without rows.
EMPTIED_FILE = "_emptied"


def purchase_month(ts: str = "order_purchase_at"):
    """Partition value of an order row: the first day of its purchase month."""
    return F.trunc(F.col(ts).cast("date"), "month")


def newest_versions(
    versions: DataFrame, key: str = "order_id", columns: tuple[str, ...] = ORDER_COLUMNS, rank_columns: tuple[str, ...] = ()
) -> DataFrame:
    """One row per ``key``: the version with the greatest ``(updated_at, *rank_columns, *columns)``.

    Struct comparison puts NULL below any value, so a NULL ``updated_at``
    loses to any stamp. ``max`` of a struct is an ordinary aggregate with a
    map-side partial step, so a key with very many versions is reduced on
    every task before the shuffle. The rule is a total order, so the result
    does not depend on arrival order or on how versions are batched.
    """
    ordering = ("updated_at", *rank_columns, *columns)
    fields = [F.col(c).alias(f"f{j}") for j, c in enumerate(ordering)]
    best = versions.groupBy(key).agg(F.max(F.struct(*fields)).alias("v"))
    first = 1 + len(rank_columns)
    return best.select(*[F.col(f"v.f{first + j}").alias(c) for j, c in enumerate(columns)])


# What decides between versions of an order with equal stamps.
DELIVERY_RANK = ("from_feed", "received_at", "batch_id")


def order_deliveries(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """All rows of the staged snapshot and change feed, with their ``DELIVERY_RANK`` columns."""
    snap = snapshot.select(
        *ORDER_COLUMNS,
        F.lit(0).alias("from_feed"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("batch_id"),
    )
    return snap.unionByName(updates.select(*ORDER_COLUMNS, F.lit(1).alias("from_feed"), "received_at", "batch_id"))


def merge_order_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Current orders: the newest version of every order across snapshot and change feed.

    Both inputs are staged orders; ``updates`` also carries ``received_at``
    and ``batch_id``. On equal ``updated_at`` a feed row beats the snapshot,
    then the later ``received_at``, the higher ``batch_id``, then the row
    greater in column order.
    """
    return newest_versions(order_deliveries(snapshot, updates), rank_columns=DELIVERY_RANK)


def order_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Every distinct version of each order, numbered in the order in which the merge ranks them.

    Equal rows are one version, standing at the best of its deliveries. Each is
    valid until the next one's ``valid_from``; the last is what the merge keeps.
    """
    rank = F.max(F.struct(*DELIVERY_RANK)).alias("rank")
    versions = order_deliveries(snapshot, updates).groupBy(*ORDER_COLUMNS).agg(rank, F.count(F.lit(1)).alias("deliveries"))
    in_order = Window.partitionBy("order_id").orderBy("updated_at", "rank", *ORDER_COLUMNS)
    return versions.select(
        "order_id",
        F.row_number().over(in_order).alias("version"),
        *ORDER_COLUMNS[1:-1],
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
        "deliveries",
    )


def table_drift(stored: DataFrame, expected: DataFrame, keys: list[str]) -> DataFrame:
    """Keys on which two tables with equal columns disagree, how, and in which columns."""
    values = [c for c in expected.columns if c not in keys]
    both = stored.select(*keys, F.struct(*values).alias("stored")).join(
        expected.select(*keys, F.struct(*values).alias("expected")), keys, "full"
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"expected.{c}")), F.lit(c)) for c in values]))
    drift = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return both.where(~F.col("stored").eqNullSafe(F.col("expected"))).select(
        *keys, drift.alias("drift"), F.when(drift == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    )


def newest_feed_versions(updates: DataFrame) -> DataFrame:
    """Newest version per order within a batch of the change feed (same tie rule)."""
    return newest_versions(updates, rank_columns=("received_at", "batch_id"))


def high_water_mark(target: DataFrame, column: str = "updated_at"):
    """Greatest ``column`` of a timestamp column (one scalar), or None when empty or all NULL."""
    return target.agg(F.max(column).alias("m")).first()["m"]


def changed_since(source: DataFrame, target: DataFrame, column: str = "updated_at") -> DataFrame:
    """Source rows strictly newer than the target's high-water mark.

    Rows with a NULL ``column`` never qualify. An empty target, or one with
    no stamp at all, lets every stamped row through.
    """
    mark = high_water_mark(target, column)
    newer = F.col(column).isNotNull()
    if mark is not None:
        newer = newer & (F.col(column) > ntz_lit(mark))
    return source.where(newer)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key matches an update, insert the rest, delete nothing."""
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def _pending_root(spark: SparkSession, target_path: str) -> str:
    ckpt = ensure_checkpoint_dir(spark).rstrip("/")
    name = target_path.rstrip("/").replace(":", "_").replace("/", "_")
    return f"{ckpt}/pending-upserts/{name}"


def _swap_in(spark: SparkSession, staged_path: str, target_path: str, partition_col: str,
             cluster: bool = False) -> None:
    """Replace the partitions that the staged rows, or the rows they replace, belong to."""
    staged = spark.read.parquet(staged_path)
    emptied = f"{staged_path}/{EMPTIED_FILE}"
    for folder in read_marker(spark, emptied).split() if exists(spark, emptied) else []:
        # A dynamic overwrite leaves partitions alone that get no rows.
        nothing = staged.drop(partition_col).limit(0)
        nothing.write.mode("overwrite").parquet(f"{target_path}/{folder}")
    staged = staged.repartition(partition_col) if cluster else staged.hint("rebalance", partition_col)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target_path)
    )
    write_marker(spark, f"{staged_path}/_APPLIED")


def touched_partitions(existing: DataFrame, updates: DataFrame, keys: list[str], partition_col: str) -> list:
    """Partition values an upsert must rewrite: those of the updates and of the keys' stored rows.

    Only the key and partition columns of the stored table are read to find
    where updated keys live now; the result is one value per partition
    (a month), so it is collected and used as a literal partition filter.
    """
    upd_keys = broadcast_if_small(updates.select(*keys))
    old = existing.select(*keys, partition_col).join(upd_keys, keys, "left_semi").select(partition_col)
    both = updates.select(partition_col).union(old).distinct()
    return [r[0] for r in both.collect()]


def in_partitions(partition_col: str, values: list):
    """Filter on a list of partition values; a NULL value selects the NULL partition."""
    present = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(present) if present else F.lit(False)
    return cond | F.col(partition_col).isNull() if len(present) < len(values) else cond


def finish_pending(spark: SparkSession, target_path: str, partition_col: str = PARTITION_COLUMN) -> int:
    """Re-apply staged partition rewrites of ``target_path`` that never completed."""
    root = _pending_root(spark, target_path)
    if not exists(spark, root):
        return 0
    done = 0
    for staged in list_folder(spark, root):
        if exists(spark, f"{staged}/_SUCCESS") and not exists(spark, f"{staged}/_APPLIED"):
            _swap_in(spark, staged, target_path, partition_col)
            done += 1
    return done


def write_partitioned(df: DataFrame, target_path: str, partition_col: str = PARTITION_COLUMN) -> None:
    """Replace the whole table at ``target_path``, partitioned by ``partition_col``.

    Rewrites still pending for the replaced table are void.
    """
    root = _pending_root(df.sparkSession, target_path)
    for staged in list_folder(df.sparkSession, root) if exists(df.sparkSession, root) else []:
        write_marker(df.sparkSession, f"{staged}/_APPLIED")
    # One file for each partition, or several for a large one, instead of one from every task.
    df.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(target_path)


def upsert_partitions(
    spark: SparkSession,
    target_path: str,
    updates: DataFrame,
    keys: list[str],
    partition_col: str = PARTITION_COLUMN,
    touched: list | None = None,
    cluster: bool = False,
) -> int:
    """Upsert ``updates`` into the partitioned Parquet table at ``target_path``.

    Only partitions that receive an update, or that held an older version
    of an updated key, are rewritten. Callers that already know those
    partitions pass them as ``touched``; otherwise the key and partition
    columns of the table are read to find them. ``cluster`` writes each
    partition from one task (one file per partition), for tables whose
    partitions are sized to fit a task, such as hash buckets. Returns the
    number of update rows.
    """
    finish_pending(spark, target_path, partition_col)
    existing = spark.read.parquet(target_path)
    ensure_checkpoint_dir(spark)
    upd = updates.checkpoint(eager=True)
    n = upd.count()
    if n == 0:
        return 0
    upd_keys = broadcast_if_small(upd.select(*keys))
    if touched is None:
        touched = touched_partitions(existing, upd, keys, partition_col)
    kept = existing.where(in_partitions(partition_col, touched)).join(upd_keys, keys, "left_anti")
    content = kept.unionByName(upd.select(*existing.columns))
    staged_path = f"{_pending_root(spark, target_path)}/{uuid.uuid4().hex}"
    # The rewrite counts as complete only once its emptied partitions are listed too.
    content.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(staged_path)
    filled = {r[0] for r in spark.read.parquet(staged_path).select(partition_col).distinct().collect()}
    emptied = [f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in touched if v not in filled]
    write_marker(spark, f"{staged_path}/{EMPTIED_FILE}", " ".join(emptied))
    write_marker(spark, f"{staged_path}/_SUCCESS")
    _swap_in(spark, staged_path, target_path, partition_col, cluster)
    # The pending folder was written by this run and is now applied.
    remove_own_folder(spark, staged_path)
    return n
