"""Incremental fact maintenance: reruns, replays, recovery and the stream all agree with a rebuild."""

import uuid

from pyspark.sql import functions as F

from tidemark.operators import incremental, marts
from tidemark.operators.incremental import PARTITION_COLUMN, purchase_month
from tidemark.plans import incremental_jobs
from tidemark.plans.inputs import Inputs
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import fact_sales_stream as stream


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_run_is_idempotent(spark, data_root, tmp_path):
    i = Inputs(spark, str(data_root / "sf0.001"))
    path = str(tmp_path / "fact")
    start = marts.fact_sales(i.items, i.orders).withColumn(PARTITION_COLUMN, purchase_month())
    incremental.write_partitioned(start, path)
    updates = incremental_jobs.staged_updates(i)
    incremental_jobs.refresh_fact_sales(spark, path, updates, i.items)
    first = sorted_rows(spark.read.parquet(path).select(*marts.FACT_SALES_COLUMNS))
    assert incremental_jobs.refresh_fact_sales(spark, path, updates, i.items) == 0
    assert sorted_rows(spark.read.parquet(path).select(*marts.FACT_SALES_COLUMNS)) == first
    keys = spark.read.parquet(path).groupBy("order_id", "order_item_id").count().where("count > 1").count()
    assert keys == 0


def test_pending_rewrite_is_finished_by_the_next_run(spark, tmp_path):
    path = str(tmp_path / "t")
    base = spark.createDataFrame([("a", 1, "2021-01-01"), ("b", 2, "2021-02-01")], "k string, v int, m string")
    incremental.write_partitioned(base.withColumnRenamed("m", PARTITION_COLUMN), path)
    # A rewrite that was staged but never swapped in, as after a crash mid-write.
    staged = f"{incremental._pending_root(spark, path)}/{uuid.uuid4().hex}"
    spark.createDataFrame([("a", 10, "2021-01-01")], "k string, v int, purchase_month string").write.parquet(staged)
    assert incremental.finish_pending(spark, path) == 1
    got = {r.k: r.v for r in spark.read.parquet(path).collect()}
    assert got == {"a": 10, "b": 2}
    assert incremental.finish_pending(spark, path) == 0


def test_upsert_replaces_and_inserts_without_deleting(spark, tmp_path):
    path = str(tmp_path / "u")
    base = spark.createDataFrame([("a", 1, "m1"), ("b", 2, "m1"), ("c", 3, "m2")], "k string, v int, purchase_month string")
    incremental.write_partitioned(base, path)
    updates = spark.createDataFrame([("b", 20, "m1"), ("d", 4, "m3")], "k string, v int, purchase_month string")
    incremental.upsert_partitions(spark, path, updates, ["k"])
    assert {r.k: r.v for r in spark.read.parquet(path).collect()} == {"a": 1, "b": 20, "c": 3, "d": 4}
    from tidemark.sources.files import list_folder

    assert list_folder(spark, incremental._pending_root(spark, path)) == []


def test_merge_is_independent_of_batching_and_order(spark, data_root):
    i = Inputs(spark, str(data_root / "sf0.001"))
    updates = incremental_jobs.staged_updates(i)
    whole = sorted_rows(incremental.merge_order_updates(i.orders, updates))
    early = updates.where("batch_id % 2 = 0")
    late = updates.where("batch_id % 2 = 1")
    step = incremental.merge_order_updates(i.orders, late)
    step = incremental.merge_order_updates(step, early)
    replayed = incremental.merge_order_updates(step, updates)
    assert sorted_rows(replayed) == whole


def test_stream_matches_batch_merge_and_survives_restart(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    i = Inputs(spark, data_dir)
    raw = i.raw("order_updates")
    landing = tmp_path / "landing"
    # Two arrival files: later batches land first, so versions arrive out of order.
    raw.where("batch_id % 2 = 1").write.parquet(str(landing / "part1"))
    state, target, ckpt = str(tmp_path / "state"), str(tmp_path / "fact"), str(tmp_path / "ckpt")
    stream.initialize(spark, i.orders, i.items, state, target)
    schema = raw.schema

    def run():
        feed = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(landing))
        stream.start(spark, feed, i.items, state, target, ckpt).awaitTermination()

    run()
    raw.where("batch_id % 2 = 0").write.parquet(str(landing / "part2"))
    run()
    run()
    merged = incremental.merge_order_updates(i.orders, incremental_jobs.staged_updates(i))
    expected = sorted_rows(marts.fact_sales(i.items, merged))
    assert sorted_rows(stream.read_fact(spark, target)) == expected


def test_changed_since_lets_everything_through_an_empty_target(spark, data_root):
    i = Inputs(spark, str(data_root / "sf0.001"))
    updates = incremental_jobs.staged_updates(i)
    empty = marts.fact_sales(i.items, i.orders).where(F.lit(False))
    assert incremental.changed_since(updates, empty).count() == updates.where("updated_at IS NOT NULL").count()


def test_month_that_loses_all_its_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "moved")
    schema = "k string, v int, purchase_month string"
    incremental.write_partitioned(spark.createDataFrame([("a", 1, "m1"), ("b", 2, None), ("c", 3, "m2")], schema), path)
    incremental.upsert_partitions(spark, path, spark.createDataFrame([("a", 9, "m2"), ("b", 8, "m2")], schema), ["k"])
    assert sorted((r.k, r.v, r.purchase_month) for r in spark.read.parquet(path).collect()) == [("a", 9, "m2"), ("b", 8, "m2"), ("c", 3, "m2")]


def test_rebuilt_table_ignores_rewrites_of_the_old_one(spark, tmp_path):
    path = str(tmp_path / "rebuilt")
    schema = "k string, v int, purchase_month string"
    incremental.write_partitioned(spark.createDataFrame([("a", 1, "m1")], schema), path)
    staged = f"{incremental._pending_root(spark, path)}/{uuid.uuid4().hex}"
    spark.createDataFrame([("a", 2, "m1")], schema).write.parquet(staged)
    incremental.write_partitioned(spark.createDataFrame([("n", 5, "m1")], schema), path)
    assert incremental.finish_pending(spark, path) == 0
    assert [(r.k, r.v) for r in spark.read.parquet(path).collect()] == [("n", 5)]


def test_stream_job_reads_a_folder_of_exports_and_resumes(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    for table in ("shop_orders", "order_items"):
        (tmp_path / f"{table}.parquet").symlink_to(source / f"{table}.parquet")
    updates = spark.read.parquet(str(source / "order_updates.parquet"))
    feed = str(tmp_path / "order_updates.parquet")
    updates.where("batch_id % 2 = 1").write.parquet(feed)
    incremental_jobs.fact_sales_stream(spark, str(tmp_path))
    updates.where("batch_id % 2 = 0").write.mode("append").parquet(feed)
    found = sorted_rows(incremental_jobs.fact_sales_stream(spark, str(tmp_path)))
    i = Inputs(spark, str(source))
    merged = incremental.merge_order_updates(i.orders, incremental_jobs.staged_updates(i))
    assert found == sorted_rows(marts.fact_sales(i.items, merged))


def test_held_results_outlast_later_runs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    fact = incremental_jobs.fact_sales_incremental(spark, data_dir)
    orders = incremental_jobs.merge_order_updates(spark, data_dir)
    before = sorted_rows(fact), sorted_rows(orders)
    stored = Warehouse(spark).current_path("fact_sales_incremental")
    incremental_jobs.sales_fact_drift(spark, data_dir).count()
    assert Warehouse(spark).current_path("fact_sales_incremental") == stored
    incremental_jobs.fact_sales_incremental(spark, data_dir)
    incremental_jobs.merge_order_updates(spark, data_dir)
    assert (sorted_rows(fact), sorted_rows(orders)) == before


def test_stream_reads_a_batch_once(spark, data_root, tmp_path):
    i = Inputs(spark, str(data_root / "sf0.001"))
    state, target = str(tmp_path / "state"), str(tmp_path / "fact")
    stream.initialize(spark, i.orders, i.items, state, target)
    feed, rows_read = i.raw("order_updates"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert stream.apply_batch(spark, feed.mapInArrow(counted, feed.schema), i.items, state, target) > 0
    assert rows_read.value == feed.count()
