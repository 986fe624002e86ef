"""CSV exports arrive whole or not at all; staging views last and follow their tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import features, marts, staging
from tidemark.operators.profiling import profile_contents
from tidemark.plans import load_jobs
from tidemark.sources import csv_exports
from tidemark.sources.raw import RAW_TABLES, SchemaMismatch, read_raw
from tidemark.sources.warehouse import RAW, Warehouse

HEADER = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
# Invented reviews with every sign that could break a field.
REVIEWS = HEADER + '\nr1,o1,5," a, ""b"" ","line\r\nbreak\\\nand \\",2021-01-01 00:00:00,\nr2,o2,1,, x ,"",\nr2,o2,1,, x ,"",\n'


def load(spark, folder, text: str, table: str = "order_reviews"):
    path = folder / f"{table}.csv"
    path.write_bytes(text.encode())
    return csv_exports.load_csv_tables(spark, {table: str(path)})[table]


def test_every_value_arrives(spark, tmp_path):
    rows = sorted(tuple(r) for r in load(spark, tmp_path, REVIEWS).collect())
    assert rows[0] == ("r1", "o1", 5, ' a, "b" ', "line\r\nbreak\\\nand \\", "2021-01-01 00:00:00", None)
    assert rows[1] == rows[2] == ("r2", "o2", 1, None, " x ", None, None)
    assert load(spark, tmp_path, HEADER + '\r\nr1,o1,5,a,"b\nc",,\r\nr2,o2,1,,,,\r\n').where("review_answer_timestamp is null").count() == 2
    load(spark, tmp_path, REVIEWS)
    contents = {r.column_name: r for r in profile_contents({"t": Warehouse(spark).read("order_reviews", RAW)}).collect()}
    assert (contents["review_comment_message"].characters, contents["review_comment_title"].null_count) == (24, 2)
    assert (contents["review_score"].characters, contents["review_score"].data_type) == (None, "bigint")


@pytest.mark.parametrize(
    "table,text",
    [
        ("order_reviews", REVIEWS.replace("order_id", "order")),
        ("order_reviews", REVIEWS + "r3,o3,four,,,,\n"),
        ("order_reviews", REVIEWS + "r3,o3,4.5,,,,\n"),
        ("order_reviews", REVIEWS + "r3,o3,4,,,\n"),
        ("order_reviews", REVIEWS + "r3,o3,4,,,,,\n"),
        ("order_payments", "order_id,payment_sequential,payment_type,payment_installments,payment_value\no,1,card,1,1.005\n"),
        ("order_payments", "order_id,payment_sequential,payment_type,payment_installments,payment_value\no,1,card,1,99999999999999999.00\n"),
    ],
)
def test_a_misfit_keeps_all_tables_as_they_are(spark, tmp_path, table, text):
    good = load(spark, tmp_path, "product_category_name,product_category_name_english\na,b\n", "category_translation").collect()
    (tmp_path / "category_translation.csv").write_text("product_category_name,product_category_name_english\nc,d\n")
    (tmp_path / f"{table}.csv").write_bytes(text.encode())
    with pytest.raises(SchemaMismatch, match=f"table {table}"):
        csv_exports.load_csv_tables(spark, {t: str(tmp_path / f"{t}.csv") for t in ("category_translation", table)})
    assert Warehouse(spark).read("category_translation", RAW).collect() == good


def test_views_return_the_staging_results_to_other_sessions(spark, data_root):
    data_dir = str(data_root / "odd")
    counted = {r.view_name: r.row_count for r in load_jobs.publish_staging_views(spark, data_dir).collect()}
    assert counted == {r.view_name: r.row_count for r in load_jobs.publish_staging_views(spark, data_dir).collect()}
    other = spark.newSession()
    for name, (table, stage) in staging.STAGERS.items():
        view, expected = other.table(f"staging.{name}"), stage(read_raw(spark, data_dir, table))
        assert view.schema.simpleString() == expected.schema.simpleString()
        assert counted[name] == expected.count()
        assert expected.exceptAll(spark.table(f"staging.{name}")).isEmpty()


def test_views_show_new_rows_of_a_replaced_table(spark, data_root):
    load_jobs.publish_staging_views(spark, str(data_root / "sf0.001"))
    one = spark.createDataFrame([("o", "c", "delivered", "2021-01-02 03:04:05", None, None, None, None)], read_raw(spark, str(data_root / "sf0.001"), "shop_orders").schema)
    Warehouse(spark).publish_table(one, "shop_orders", RAW)
    assert [r.updated_at for r in spark.newSession().table("staging.stg_orders").collect()] == [dt.datetime(2021, 1, 2, 3, 4, 5)]


def test_exports_survive_the_way_through_csv(spark, data_root, tmp_path):
    data_dir = str(data_root / "odd")
    for name in RAW_TABLES:
        df = read_raw(spark, data_dir, name)
        df.write.options(**{k: v for k, v in csv_exports.CSV_FORMAT.items() if k != "multiLine"}, nullValue="", emptyValue="").csv(f"{tmp_path}/{name}.csv")
    load_jobs.load_csv_exports(spark, str(tmp_path))
    for name in RAW_TABLES:
        loaded, df = Warehouse(spark).read(name, RAW), read_raw(spark, data_dir, name).replace("", None)
        assert loaded.count() == df.count() and df.exceptAll(loaded).isEmpty()


def test_tables_from_stored_order_totals(spark):
    # Made-up rows: an order that comes twice, ids and values that are null, orders without items or payments.
    orders = spark.createDataFrame(
        [("a", "c1", "delivered", "2022-01-03"), ("a", "c1", "delivered", "2022-01-03"), ("b", "c1", "shipped", "2022-02-01"), ("c", None, "delivered", None),
         ("d", "c2", "canceled", "2022-02-02"), ("e", "c3", None, "2022-02-02"), (None, "c2", "delivered", "2022-03-01"), ("f", "c4", "delivered", "2022-04-01")],
        "order_id string, customer_id string, order_status string, day string",
    ).select("*", F.col("day").cast("timestamp_ntz").alias("order_purchase_at"), F.col("day").cast("timestamp_ntz").alias("updated_at"))
    items = spark.sql("SELECT col1 AS order_id, CAST(col2 AS decimal(19,2)) AS total_item_value FROM VALUES ('a', 3.5), ('a', 2), ('b', NULL), ('c', 7), ('d', 1), (NULL, 9)")
    payments = spark.sql("SELECT col1 AS order_id, CAST(col2 AS decimal(18,2)) AS payment_value FROM VALUES ('a', 1), ('a', 4.5), ('c', NULL), ('f', 2), (NULL, 9)")
    customers = spark.createDataFrame([("c1", "sp"), ("c2", "rj"), ("c4", None)], "customer_id string, customer_state string")
    totals = marts.order_totals(orders, items, payments).checkpoint()
    for alone, shared in (
        (marts.revenue_summary(orders, items, payments), marts.revenue_summary(orders, items, payments, totals=totals)),
        (marts.revenue_by_state(orders, customers, items), marts.revenue_by_state(orders, customers, items, totals)),
        (features.customer_ltv(orders, items, payments), features.customer_ltv(orders, items, payments, totals=totals)),
        (features.monthly_revenue_forecast(items, orders), features.monthly_revenue_forecast(items, orders, totals=totals)),
    ):
        assert alone.count() and sorted(map(str, alone.collect())) == sorted(map(str, shared.collect()))
