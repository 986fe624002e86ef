"""Readers, schema validation and the warehouse layers."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import load_jobs
from tidemark.sources import SchemaMismatch, Warehouse, read_csv, validate_schema
from tidemark.sources.documents import read_text_files
from tidemark.sources.raw import RAW_TABLES, schema_of


def test_read_text_files_filters_types(spark, tmp_path):
    (tmp_path / "docs" / "deep").mkdir(parents=True)
    (tmp_path / "docs" / "notes.md").write_text("hello\nworld")
    (tmp_path / "docs" / "image.png").write_bytes(b"\x89PNG")
    (tmp_path / "docs" / "deep" / "guide.TXT").write_text("guide")
    got = {r.source.rsplit("/", 1)[1]: r.text for r in read_text_files(spark, str(tmp_path / "docs")).collect()}
    assert got == {"notes.md": "hello\nworld", "guide.TXT": "guide"}


def test_read_csv_keeps_line_breaks_in_quoted_fields(spark, tmp_path):
    # A made-up review export with a line break inside a quoted field.
    path = tmp_path / "reviews.csv"
    path.write_text('review_id,review_comment_message\nr1,"first line\r\nsecond line"\nr2,plain\n')
    df = read_csv(spark, str(path), "review_id string, review_comment_message string", multi_line=True)
    got = {r.review_id: r.review_comment_message for r in df.collect()}
    assert got == {"r1": "first line\r\nsecond line", "r2": "plain"}


def test_validate_schema_names_the_table(spark):
    good = spark.createDataFrame([], schema_of("sellers"))
    assert validate_schema(good.toDF(*[c.upper() for c in good.columns]), "sellers").columns == good.columns
    with pytest.raises(SchemaMismatch, match="sellers"):
        validate_schema(good.drop("seller_state"), "sellers")
    with pytest.raises(SchemaMismatch, match="sellers"):
        validate_schema(good.withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("string")), "sellers")


def test_publish_table_stores_descriptions_and_replaces(spark):
    wh = Warehouse(spark)
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    wh.publish_table(df, "described", "marts", comment="A small table.", column_comments={"id": "The key."})
    again = wh.publish_table(df.union(df), "described", "marts", comment="A small table.", column_comments={"id": "The key."})
    assert again.count() == 2
    info = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE marts.described").collect()}
    assert info["id"] == "The key."
    extended = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED marts.described").collect()}
    assert extended.get("Comment") == "A small table."


def test_replace_unless_empty_keeps_the_old_table(spark):
    wh = Warehouse(spark)
    first = spark.createDataFrame([(1, 0.5)], "id long, score double")
    assert wh.replace_unless_empty(first, "scores_kept")
    assert not wh.replace_unless_empty(first.where(F.lit(False)), "scores_kept")
    assert [tuple(r) for r in wh.read("scores_kept").collect()] == [(1, 0.5)]


def test_ingest_rejects_a_changed_export(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    for name in RAW_TABLES:
        df = spark.read.parquet(str(source / f"{name}.parquet"))
        if name == "products":
            df = df.drop("product_photos_qty")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="products"):
        load_jobs.ingest_raw_tables(spark, str(tmp_path))


def test_ingest_and_refresh_publish_every_object(spark, data_root):
    counts = {r.table_name: r.row_count for r in load_jobs.ingest_raw_tables(spark, str(data_root / "sf0.001")).collect()}
    assert set(counts) == set(RAW_TABLES)
    published = {(r.table_name, r.layer): r.row_count for r in load_jobs.refresh_from_raw(spark).collect()}
    assert len(published) == 24 and sum(1 for _, layer in published if layer == "staging") == 9
    assert published[("stg_orders", "staging")] == counts["shop_orders"]
    assert spark.table("marts.fact_sales").count() == published[("fact_sales", "marts")]
    first = sorted(tuple(r) for r in spark.table("marts.customer_ltv").collect())
    load_jobs.refresh_from_raw(spark).collect()
    assert sorted(tuple(r) for r in spark.table("marts.customer_ltv").collect()) == first


def test_cluster_settings_scale_with_input():
    from tidemark import cluster_settings

    small = cluster_settings(10 << 30)
    large = cluster_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(cluster_settings(10 << 40)["spark.sql.shuffle.partitions"]) == 10 * 4 * 1024
    assert int(large["spark.sql.shuffle.partitions"]) == 200_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert large["spark.storage.decommission.shuffleBlocks.enabled"] == "true"


def test_checks_on_stored_layers_match_fresh_checks(spark, data_root):
    from tidemark.plans import quality_jobs

    data_dir = str(data_root / "sf0.001")
    load_jobs.refresh_warehouse(spark, data_dir).collect()
    stored = sorted(tuple(r) for r in quality_jobs.run_stored_checks(spark).collect())
    fresh = sorted(tuple(r) for r in quality_jobs.run_data_tests(spark, data_dir).collect())
    assert stored == fresh and len(stored) == 55


def test_read_csv_infers_types_without_a_schema(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    path.write_text("seller_id,seller_zip_code_prefix,seller_city\ns1,1001,x\ns2,2002,y\n")
    df = read_csv(spark, str(path))
    assert dict(df.dtypes) == {"seller_id": "string", "seller_zip_code_prefix": "int", "seller_city": "string"}


def test_publish_without_a_layer_uses_the_default_database(spark):
    df = spark.createDataFrame([(1,)], "id long")
    Warehouse(spark).publish_table(df, "plain_table", layer=None)
    assert spark.table("plain_table").count() == 1


def test_held_result_survives_a_new_version(spark, tmp_path):
    from tidemark.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, str(tmp_path / "versions"))
    held = warehouse.publish_table(spark.range(3), "numbers", layer=None)
    warehouse.publish_table(spark.range(5), "numbers", layer=None)
    assert held.count() == 3
    assert warehouse.read("numbers", layer=None).count() == spark.table("numbers").count() == 5
