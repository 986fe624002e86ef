"""References between raw tables that lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Referring table and column, referenced table and column.
REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def check_references(tables: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Rows and distinct values of each referring column that the referenced table does not hold.

    NULL refers to nothing and never fails. Both sides are reduced to distinct
    values before they meet, so a value on very many rows stays cheap.
    """

    def check(table: str, column: str, referenced: str, key: str) -> DataFrame:
        used = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        held = tables[referenced].select(F.col(key).alias("value")).distinct()
        missing = used.join(held, "value", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures"), F.count(F.lit(1)).alias("missing_values")
        )
        return missing.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(referenced).alias("referenced_table"),
            "failures",
            "missing_values",
            (F.col("failures") == 0).alias("passed"),
        )

    return reduce(DataFrame.unionByName, [check(*r) for r in references])
