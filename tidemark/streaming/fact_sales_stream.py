"""Keep the sales fact current from the arriving order change feed.

The feed is read with Structured Streaming; each micro-batch is merged into
a stored table of current order versions and the sales rows of orders
whose winning version changed are upserted into the stored fact. The
winner rule is a total order, so the final tables do not depend on batch
sizes, arrival order, replays or restarts:

* within a batch, and against the stored version, the newest version wins
  (``tidemark.operators.incremental.newest_versions``);
* the fact is updated before the current-orders table, so a batch replayed
  after a failure between the two writes still finds its orders changed and
  rewrites the same fact rows again.

No streaming state store is used; the stored current-orders table is the
state. It is partitioned by a hash bucket of the order id, so a batch reads
only the buckets of its own orders. The fact is partitioned by purchase
month; the months to rewrite are those of the changed orders' old and new
versions, both at hand, so the fact is never scanned to find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.joins import broadcast_if_small
from tidemark.operators import marts
from tidemark.operators.incremental import (
    PARTITION_COLUMN,
    in_partitions,
    newest_versions,
    purchase_month,
    upsert_partitions,
    write_partitioned,
)
from tidemark.operators.staging import ORDER_COLUMNS, stage_order_columns
from tidemark.sources.files import read_marker, write_marker

RANK_COLUMNS = ("from_feed", "received_at", "batch_id")
STATE_COLUMNS = (*ORDER_COLUMNS, *RANK_COLUMNS)
BUCKET_COLUMN = "order_bucket"
# The state is split into hash buckets of about this many orders (at most
# MAX_BUCKETS); a batch rewrites only the buckets its orders fall in. The
# count is fixed when the state is created and kept beside it.
ORDERS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16_384
BUCKET_COUNT_FILE = "_bucket_count"


def order_bucket(buckets: int):
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def bucket_count(orders: int) -> int:
    """Number of state buckets for a state of ``orders`` orders."""
    return max(1, min(MAX_BUCKETS, -(-orders // ORDERS_PER_BUCKET)))


def stored_bucket_count(spark: SparkSession, state_path: str) -> int:
    """The bucket count the state was created with."""
    return int(read_marker(spark, f"{state_path}/{BUCKET_COUNT_FILE}").strip())


def _distinct_values(df: DataFrame, column: str) -> list:
    """The few distinct values of a partition column (months or buckets), collected."""
    return [r[0] for r in df.select(column).distinct().collect()]


def initialize(spark: SparkSession, snapshot: DataFrame, items: DataFrame, state_path: str, target_path: str) -> int:
    """Write the starting state (the staged snapshot) and the starting sales fact.

    Returns the state's bucket count, sized from the snapshot and stored
    beside the state so later batches and restarts use the same one.
    """
    buckets = bucket_count(snapshot.count())
    state = snapshot.select(
        *ORDER_COLUMNS,
        F.lit(0).alias("from_feed"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("batch_id"),
    ).withColumn(BUCKET_COLUMN, order_bucket(buckets))
    write_partitioned(state.repartition(BUCKET_COLUMN), state_path, BUCKET_COLUMN)
    write_marker(spark, f"{state_path}/{BUCKET_COUNT_FILE}", str(buckets))
    write_partitioned(marts.fact_sales(items, snapshot).withColumn(PARTITION_COLUMN, purchase_month()), target_path)
    return buckets


def apply_batch(
    spark: SparkSession, raw_batch: DataFrame, items: DataFrame, state_path: str, target_path: str,
    buckets: int | None = None,
) -> int:
    """Merge one batch of raw feed rows into the state and the fact; returns changed orders."""
    buckets = buckets or stored_bucket_count(spark, state_path)
    feed = stage_order_columns(raw_batch, "batch_id", "received_at").withColumn("from_feed", F.lit(1))
    # Read by several steps, each of which would otherwise read and shuffle the batch again.
    incoming = newest_versions(feed, columns=STATE_COLUMNS, rank_columns=RANK_COLUMNS).persist()
    try:
        return _merge(spark, incoming, items, state_path, target_path, buckets)
    finally:
        incoming.unpersist()


def _merge(spark: SparkSession, incoming: DataFrame, items: DataFrame, state_path: str, target_path: str, buckets: int) -> int:
    """Merge the newest versions of a batch into the state and the fact; returns changed orders."""
    stored = spark.read.parquet(state_path)
    ids = broadcast_if_small(incoming.select("order_id"))
    touched_buckets = _distinct_values(incoming.select(order_bucket(buckets).alias(BUCKET_COLUMN)), BUCKET_COLUMN)
    prior = (
        stored.where(in_partitions(BUCKET_COLUMN, touched_buckets))
        .join(ids, "order_id", "left_semi")
        .select(*STATE_COLUMNS)
    )
    merged = newest_versions(prior.unionByName(incoming), columns=STATE_COLUMNS, rank_columns=RANK_COLUMNS)
    same = [merged[c].eqNullSafe(prior[c]) for c in STATE_COLUMNS]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    changed = merged.join(prior, cond, "left_anti").checkpoint(eager=True)
    if changed.isEmpty():
        return 0
    changed_ids = broadcast_if_small(changed.select("order_id"))
    old_versions = prior.join(changed_ids, "order_id", "left_semi")
    months = _distinct_values(
        changed.select(purchase_month().alias(PARTITION_COLUMN)).union(
            old_versions.select(purchase_month().alias(PARTITION_COLUMN))
        ),
        PARTITION_COLUMN,
    )
    fact_rows = marts.fact_sales(items, changed).withColumn(PARTITION_COLUMN, purchase_month())
    upsert_partitions(spark, target_path, fact_rows, ["order_id", "order_item_id"], PARTITION_COLUMN, months)
    state_rows = changed.withColumn(BUCKET_COLUMN, order_bucket(buckets))
    return upsert_partitions(
        spark, state_path, state_rows, ["order_id"], BUCKET_COLUMN, _distinct_values(state_rows, BUCKET_COLUMN),
        cluster=True,
    )


def start(
    spark: SparkSession,
    feed: DataFrame,
    items: DataFrame,
    state_path: str,
    target_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Run the feed through ``apply_batch`` until everything available is processed.

    ``feed`` is a streaming DataFrame of raw change-feed rows. The stream
    keeps its progress in ``checkpoint_path``; starting again with the same
    path resumes after the last committed batch.
    """
    buckets = stored_bucket_count(spark, state_path)

    def each(batch: DataFrame, epoch_id: int) -> None:
        apply_batch(spark, batch, items, state_path, target_path, buckets)

    return (
        feed.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_fact(spark: SparkSession, target_path: str) -> DataFrame:
    """The stored sales fact without its partition column."""
    return spark.read.parquet(target_path).select(*marts.FACT_SALES_COLUMNS)
