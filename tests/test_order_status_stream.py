"""The status board equals a count over the merged orders, however the changes arrive."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import incremental
from tidemark.operators.staging import stage_order_columns
from tidemark.plans import incremental_jobs
from tidemark.plans.inputs import Inputs
from tidemark.sources.raw import schema_of
from tidemark.streaming import fact_sales_stream, order_status_stream as stream


def board(spark, path):
    return {r.order_status: (r.orders, r.item_value, r.oldest_purchase_at) for r in stream.read_board(spark, path).collect()}


def expected_board(spark, data_dir):
    i = Inputs(spark, data_dir)
    merged = incremental.merge_order_updates(i.orders, incremental_jobs.staged_updates(i))
    return board_of(stream._with_value(merged, i.items))


def board_of(orders):
    counted = stream.count_buckets(orders.withColumn("order_bucket", F.lit(0)))
    return {r.order_status: (r.orders, r.item_value, r.oldest_purchase_at) for r in counted.collect()}


def test_any_split_and_replay_gives_the_same_board(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(fact_sales_stream, "ORDERS_PER_BUCKET", 300)
    data_dir = str(data_root / "sf0.001")
    i = Inputs(spark, data_dir)
    state, path = str(tmp_path / "state"), str(tmp_path / "board")
    stream.initialize(spark, i.orders, i.items, state, path)
    raw = i.raw("order_updates")
    for part in (2, 0, 1, 0):
        stream.apply_batch(spark, raw.where(F.col("batch_id") % 3 == part), i.items, state, path)
    assert board(spark, path) == expected_board(spark, data_dir)


def test_stream_goes_on_after_a_stop(spark, data_root, tmp_path):
    source = data_root / "odd"
    for table in ("shop_orders", "order_items"):
        (tmp_path / f"{table}.parquet").symlink_to(source / f"{table}.parquet")
    updates = spark.read.parquet(str(source / "order_updates.parquet"))
    feed = str(tmp_path / "order_updates.parquet")
    updates.where("batch_id % 2 = 1").write.parquet(feed)
    incremental_jobs.order_status_stream(spark, str(tmp_path))
    updates.where("batch_id % 2 = 0").write.mode("append").parquet(feed)
    found = incremental_jobs.order_status_stream(spark, str(tmp_path))
    assert {r.order_status: (r.orders, r.item_value, r.oldest_purchase_at) for r in found.collect()} == expected_board(spark, str(source))


def test_an_order_leaves_its_old_status(spark, tmp_path):
    def order(order_id, status, hour, *feed):
        return (order_id, "c", status, f"2021-01-01 {hour:02}:00:00", None, None, None, None, *feed)

    snapshot = stage_order_columns(spark.createDataFrame([order("a", "created", 1), order("b", "created", 2)], schema_of("shop_orders")))
    items = spark.createDataFrame([("a", 1, "p", "s", Decimal("5.00"), Decimal("1.00"), Decimal("6.00"))],
                                  "order_id string, order_item_id bigint, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2), total_item_value decimal(19,2)")
    state, path = str(tmp_path / "state"), str(tmp_path / "board")
    stream.initialize(spark, snapshot, items, state, path)
    assert board(spark, path) == {"created": (2, Decimal("6.00"), dt.datetime(2021, 1, 1, 1))}
    change = spark.createDataFrame([order("a", None, 3, 1, dt.datetime(2021, 1, 2))], schema_of("order_updates"))
    for _ in range(2):
        stream.apply_batch(spark, change, items, state, path)
        assert board(spark, path) == {"created": (1, Decimal("0.00"), dt.datetime(2021, 1, 1, 2)), None: (1, Decimal("6.00"), dt.datetime(2021, 1, 1, 3))}
    last = spark.createDataFrame([order("b", None, 4, 2, dt.datetime(2021, 1, 3))], schema_of("order_updates"))
    stream.apply_batch(spark, last, items, state, path)
    assert board(spark, path) == {None: (2, Decimal("6.00"), dt.datetime(2021, 1, 1, 3))}
