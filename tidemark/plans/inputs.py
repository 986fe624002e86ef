"""Raw and staged inputs of a job, read from one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import staging
from tidemark.sources.raw import read_raw


class Inputs:
    """Lazily reads each raw export once per job and stages it on demand.

    Nothing is cached in memory: every staged frame is a projection over a
    Parquet scan, so Catalyst prunes columns and pushes filters into the
    scan of each query that uses it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def staged(self, stg_name: str) -> DataFrame:
        source, stage = staging.STAGERS[stg_name]
        return stage(self.raw(source))

    @cached_property
    def orders(self) -> DataFrame:
        return self.staged("stg_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.staged("stg_order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.staged("stg_order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.staged("stg_order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        return self.staged("stg_customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.staged("stg_sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.staged("stg_products")

    @cached_property
    def translation(self) -> DataFrame:
        return self.staged("stg_category_translation")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.staged("stg_geolocation")
