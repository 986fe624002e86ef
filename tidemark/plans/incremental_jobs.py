"""Jobs that keep orders and the sales fact current from the order change feed.

Stored targets live in the marts layer and are partitioned by purchase month,
so an update rewrites only the months it touches. A job that starts a target
anew does so in a new version of the table, so results of earlier runs stay whole.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.joins import broadcast_if_small
from tidemark.operators import incremental, marts
from tidemark.operators.incremental import PARTITION_COLUMN, purchase_month
from tidemark.operators.staging import ORDER_COLUMNS, stage_order_columns
from tidemark.plans.inputs import Inputs
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.files import exists, is_folder, write_marker
from tidemark.sources.raw import schema_of
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import fact_sales_stream as stream
from tidemark.streaming import order_status_stream as status_stream


def staged_updates(i: Inputs) -> DataFrame:
    """The change feed staged like the snapshot, keeping ``batch_id`` and ``received_at``."""
    return stage_order_columns(i.raw("order_updates"), "batch_id", "received_at")


def _null_safe_same(left: DataFrame, right: DataFrame, columns) -> object:
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders: the snapshot with the newest version of every order applied.

    The stored table starts as the staged snapshot; only orders whose
    winning version differs from the stored row are rewritten.
    """
    i, wh = Inputs(spark, data_dir), Warehouse(spark)
    path = wh.new_version("current_orders")
    incremental.write_partitioned(i.orders.withColumn(PARTITION_COLUMN, purchase_month()), path)
    updates = staged_updates(i)
    # Orders without changes cannot have a new winner and stay out of the merge.
    named = broadcast_if_small(updates.select("order_id").distinct())
    stored = spark.read.parquet(path).select(*ORDER_COLUMNS).join(named, "order_id", "left_semi")
    merged = incremental.merge_order_updates(stored, updates)
    changed = merged.join(stored, _null_safe_same(merged, stored, ORDER_COLUMNS), "left_anti")
    incremental.upsert_partitions(spark, path, changed.withColumn(PARTITION_COLUMN, purchase_month()), ["order_id"])
    return wh.make_current(path, "current_orders", comment="Newest version of every order.", partitioned=True).select(*ORDER_COLUMNS)


def changed_orders_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows strictly newer than the sales fact's greatest ``updated_at``."""
    i = Inputs(spark, data_dir)
    target = marts.fact_sales(i.items, i.orders)
    return incremental.changed_since(staged_updates(i), target)


def refresh_fact_sales(spark: SparkSession, target_path: str, updates: DataFrame, items: DataFrame) -> int:
    """One incremental run over a stored, month-partitioned sales fact.

    Takes feed rows newer than the fact's high-water mark, keeps the newest
    version per order, rebuilds those orders' sales rows and upserts them on
    ``(order_id, order_item_id)``. Changes at or below the mark are skipped.
    A repeated run finds nothing newer and changes nothing.
    """
    incremental.finish_pending(spark, target_path)
    target = spark.read.parquet(target_path)
    newest = incremental.newest_feed_versions(incremental.changed_since(updates, target))
    rows = marts.fact_sales(items, newest).withColumn(PARTITION_COLUMN, purchase_month())
    return incremental.upsert_partitions(spark, target_path, rows, ["order_id", "order_item_id"])


def _start_and_refresh(spark: SparkSession, i: Inputs, path: str) -> DataFrame:
    """Write the full sales fact to ``path``, apply one incremental run to it and read it."""
    incremental.write_partitioned(marts.fact_sales(i.items, i.orders).withColumn(PARTITION_COLUMN, purchase_month()), path)
    refresh_fact_sales(spark, path, staged_updates(i), i.items)
    return spark.read.parquet(path).select(*marts.FACT_SALES_COLUMNS)


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the full sales fact, apply one incremental run, return the target."""
    wh = Warehouse(spark)
    path = wh.new_version("fact_sales_incremental")
    found = _start_and_refresh(spark, Inputs(spark, data_dir), path)
    wh.make_current(path, "fact_sales_incremental", comment="Sales fact kept by incremental runs.", partitioned=True)
    return found


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order with the time in which it was valid, stored."""
    i = Inputs(spark, data_dir)
    history = incremental.order_history(i.orders, staged_updates(i))
    return Warehouse(spark).publish_table(history, "order_history", comment="Every version of each order.")


def sales_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which an incrementally kept sales fact differs from a full rebuild.

    The incremental run happens on a copy in the checkpoint folder, so no stored table changes.
    """
    i = Inputs(spark, data_dir)
    current = incremental.merge_order_updates(i.orders, staged_updates(i))
    kept = _start_and_refresh(spark, i, f"{ensure_checkpoint_dir(spark).rstrip('/')}/fact-sales-{uuid.uuid4().hex}")
    return incremental.table_drift(kept, marts.fact_sales(i.items, current), ["order_id", "order_item_id"])


def fact_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new change-feed files into the sales fact and return it.

    The deployment (state, fact, stream checkpoint) lives under
    ``<warehouse>/streams/fact_sales``, in a folder for each ``data_dir``. The
    first call starts it from the snapshot; later calls go on where the last
    one stopped. The feed is one file or a folder of files.
    """
    i = Inputs(spark, data_dir)
    root = _deployment(spark, "fact_sales", data_dir)
    state, target, checkpoint = f"{root}/current_orders", f"{root}/fact_sales", f"{root}/checkpoint"
    if not exists(spark, f"{root}/_ready"):
        stream.initialize(spark, i.orders, i.items, state, target)
        write_marker(spark, f"{root}/_ready")
    stream.start(spark, _update_feed(spark, data_dir), i.items, state, target, checkpoint).awaitTermination()
    return stream.read_fact(spark, target)


def _deployment(spark: SparkSession, stream_name: str, data_dir: str) -> str:
    """The folder of a stream's state, results and progress for the feed in ``data_dir``."""
    return f"{Warehouse(spark).root}/streams/{stream_name}/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def _update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order change feed as a stream of files: one file or a folder of them."""
    files = spark.readStream.schema(schema_of("order_updates"))
    feed_path = f"{data_dir}/order_updates.parquet"
    if is_folder(spark, feed_path):
        return files.parquet(feed_path)
    return files.option("pathGlobFilter", "order_updates.parquet").parquet(data_dir)


def order_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new change-feed files into the board of order statuses and return it.

    The board, the orders behind it and the stream's progress live under
    ``<warehouse>/streams/order_status``; later calls go on where the last one stopped.
    """
    i = Inputs(spark, data_dir)
    root = _deployment(spark, "order_status", data_dir)
    state, board = f"{root}/current_orders", f"{root}/board"
    if not exists(spark, f"{root}/_ready"):
        status_stream.initialize(spark, i.orders, i.items, state, board)
        write_marker(spark, f"{root}/_ready")
    status_stream.start(spark, _update_feed(spark, data_dir), i.items, state, board, f"{root}/checkpoint").awaitTermination()
    return status_stream.read_board(spark, board)
