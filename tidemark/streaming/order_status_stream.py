"""Keep a board of the orders in each status as order changes arrive.

The newest version of every order is stored in hash buckets, as for the sales
fact, together with the value of the order's items. The board is stored in the
same buckets: one row for each bucket and status. A micro-batch rewrites the
buckets of its orders and then counts those buckets anew. So an order leaves its
old status by itself, the earliest purchase of a status is right even when that
order leaves it, and a batch that is replayed, or was cut short between the two
writes, gives the same board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import MONEY_TYPE
from tidemark.functions.joins import broadcast_if_small
from tidemark.operators.incremental import in_partitions, newest_versions, order_deliveries, upsert_partitions, write_partitioned
from tidemark.operators.marts import items_per_order
from tidemark.operators.staging import stage_order_columns
from tidemark.sources.files import write_marker
from tidemark.streaming.fact_sales_stream import (
    BUCKET_COLUMN,
    BUCKET_COUNT_FILE,
    RANK_COLUMNS,
    STATE_COLUMNS,
    bucket_count,
    order_bucket,
    stored_bucket_count,
)


def _with_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_value``, 0 for orders without items."""
    values = items_per_order(items).select("order_id", "items_value")
    return orders.join(values, "order_id", "left").withColumn("item_value", F.coalesce("items_value", F.lit(0)).cast(MONEY_TYPE)).drop("items_value")


def count_buckets(state: DataFrame) -> DataFrame:
    """One row for each bucket and status of the stored orders."""
    return state.groupBy(BUCKET_COLUMN, "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_value").cast(MONEY_TYPE).alias("item_value"),
        F.min("order_purchase_at").alias("oldest_purchase_at"),
    )


def initialize(spark: SparkSession, snapshot: DataFrame, items: DataFrame, state_path: str, board_path: str) -> None:
    """Write the starting orders (the staged snapshot) and their board."""
    buckets = bucket_count(snapshot.count())
    state = _with_value(order_deliveries(snapshot, _no_updates(snapshot)), items).withColumn(BUCKET_COLUMN, order_bucket(buckets))
    write_partitioned(state, state_path, BUCKET_COLUMN)
    write_marker(spark, f"{state_path}/{BUCKET_COUNT_FILE}", str(buckets))
    write_partitioned(count_buckets(spark.read.parquet(state_path)), board_path, BUCKET_COLUMN)


def _no_updates(snapshot: DataFrame) -> DataFrame:
    return snapshot.limit(0).withColumns({"received_at": F.lit(None).cast("timestamp_ntz"), "batch_id": F.lit(None).cast("bigint")})


def apply_batch(spark: SparkSession, raw_batch: DataFrame, items: DataFrame, state_path: str, board_path: str) -> None:
    """Merge one batch of raw feed rows into the stored orders and count their buckets anew."""
    buckets = stored_bucket_count(spark, state_path)
    feed = stage_order_columns(raw_batch, "batch_id", "received_at").withColumn("from_feed", F.lit(1))
    incoming = newest_versions(feed, columns=STATE_COLUMNS, rank_columns=RANK_COLUMNS).withColumn(BUCKET_COLUMN, order_bucket(buckets))
    touched = [row[0] for row in incoming.select(BUCKET_COLUMN).distinct().collect()]
    if not touched:
        return
    ids = broadcast_if_small(incoming.select("order_id"))
    known = spark.read.parquet(state_path).where(in_partitions(BUCKET_COLUMN, touched)).join(ids, "order_id", "left_semi").select(*STATE_COLUMNS)
    winners = newest_versions(known.unionByName(incoming.select(*STATE_COLUMNS)), columns=STATE_COLUMNS, rank_columns=RANK_COLUMNS)
    # Versions from the feed only: what is stored already need not be written again.
    winners = winners.where("from_feed = 1").join(known, [winners[c].eqNullSafe(known[c]) for c in STATE_COLUMNS], "left_anti")
    rows = _with_value(winners, items.join(ids, "order_id", "left_semi")).withColumn(BUCKET_COLUMN, order_bucket(buckets))
    upsert_partitions(spark, state_path, rows, ["order_id"], BUCKET_COLUMN, touched, cluster=True)
    board = count_buckets(spark.read.parquet(state_path).where(in_partitions(BUCKET_COLUMN, touched)))
    board.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COLUMN).parquet(board_path)


def start(spark: SparkSession, feed: DataFrame, items: DataFrame, state_path: str, board_path: str, checkpoint_path: str) -> StreamingQuery:
    """Process everything that has arrived in ``feed`` (raw change-feed rows), then stop; a later start goes on from there."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            apply_batch(spark, batch, items, state_path, board_path)
        finally:
            batch.unpersist()

    return feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """Orders, item value and earliest purchase of each status that has orders."""
    return spark.read.parquet(board_path).groupBy("order_status").agg(
        F.sum("orders").alias("orders"),
        F.sum("item_value").cast(MONEY_TYPE).alias("item_value"),
        F.min("oldest_purchase_at").alias("oldest_purchase_at"),
    )
