"""Revenue by customer zip prefix, shipping by distance, and the city dimension."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import day_diff, money_sum, norm_text, valid_order
from tidemark.operators.marts import items_per_order

EARTH_RADIUS_KM = 6371.0
# Rank accuracy of the approximate medians (relative rank error about 1/accuracy).
MEDIAN_ACCURACY = 10_000


def zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """``zip_code_prefix, latitude, longitude, points`` per prefix.

    Coordinates are approximate medians, so the few points far outside the
    country and the many exact repeats do not drag them; the quantile
    sketch is merged map-side, so a prefix holding a large share of the
    points never gathers its rows in one task.
    """
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.percentile_approx("geolocation_lat", 0.5, MEDIAN_ACCURACY).alias("latitude"),
        F.percentile_approx("geolocation_lng", 0.5, MEDIAN_ACCURACY).alias("longitude"),
        F.count(F.lit(1)).alias("points"),
    )


def shipping_by_distance(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Items, mean freight and mean delivery days per 100 km between seller and customer.

    A zip prefix lies at the exact medians of its points. Items are summed per
    customer and seller, then per pair of prefixes, before places are looked up.
    Items whose distance is unknown form the NULL band.
    """
    days = day_diff("delivered_customer_at", "order_purchase_at")
    sums = ("items", "freight", "days", "delivered")
    pairs = (
        items.select("order_id", "seller_id", "freight_value")
        .join(orders.where(valid_order()).select("order_id", "customer_id", days.alias("days")), "order_id")
        .groupBy("customer_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("freight_value").alias("freight"),
            F.sum("days").alias("days"),
            F.count("days").alias("delivered"),
        )
        .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip")), "customer_id", "left")
        .join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip")), "seller_id", "left")
        .groupBy("to_zip", "from_zip")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    places = geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.radians(F.median("geolocation_lat")).alias("lat"), F.radians(F.median("geolocation_lng")).alias("lng")
    )
    located = pairs.join(places.toDF("to_zip", "lat1", "lng1"), "to_zip", "left").join(
        places.toDF("from_zip", "lat2", "lng2"), "from_zip", "left"
    )
    across = F.pow(F.sin((F.col("lat2") - F.col("lat1")) / 2), 2) + F.cos("lat1") * F.cos("lat2") * F.pow(
        F.sin((F.col("lng2") - F.col("lng1")) / 2), 2
    )
    distance = F.when(across.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0)))))
    bands = located.groupBy((F.floor(distance / 100) * 100).alias("distance_band_km")).agg(*[F.sum(c).alias(c) for c in sums])
    return bands.select(
        "distance_band_km",
        F.col("items").cast("bigint").alias("items"),
        F.try_divide(F.col("freight").cast("double"), F.col("items").cast("double")).alias("average_freight"),
        F.try_divide(F.col("days").cast("double"), F.col("delivered").cast("double")).alias("average_delivery_days"),
    )


def revenue_by_zip_region(orders: DataFrame, customers: DataFrame, items: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Valid-order revenue, orders and customers per customer zip prefix, with coordinates.

    Orders are reduced to one row per customer before the customer lookup
    (as for revenue by state); orders of unknown customers form the NULL
    prefix. Coordinates are NULL for prefixes without geolocation points.
    """
    per_customer = (
        orders.where(valid_order())
        .select("order_id", "customer_id")
        .join(items_per_order(items).select("order_id", "items_value"), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("items_value").alias("revenue"), F.countDistinct("order_id").alias("orders"))
    )
    located = per_customer.join(
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")), "customer_id", "left"
    )
    per_zip = located.groupBy("zip_code_prefix").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("order_count"),
        F.count(F.lit(1)).alias("customers"),
    )
    return per_zip.join(zip_coordinates(geolocation).drop("points"), "zip_code_prefix", "left").select(
        "zip_code_prefix", "revenue", "order_count", "customers", "latitude", "longitude"
    )


def _folded(text: str | None) -> str | None:
    """Lower case, without accents, with single spaces."""
    if text is None:
        return None
    letters = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())


def city_dimension(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per city and state of the three raw tables, whose spellings are brought together.

    Rows are counted per spelling first, so only distinct spellings are folded.
    """
    sources = {
        "customers": customers.select(F.col("customer_city").alias("city"), F.col("customer_state").alias("in_state")),
        "sellers": sellers.select(F.col("seller_city").alias("city"), F.col("seller_state").alias("in_state")),
        "geolocation_points": geolocation.select(F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("in_state")),
    }
    counted = [df.groupBy("city", "in_state").agg(*[F.count(F.lit(1)).alias(c) if c == name else F.lit(0).cast("bigint").alias(c) for c in sources])
               for name, df in sources.items()]
    spelt = reduce(DataFrame.unionByName, counted).groupBy("city", "in_state").agg(*[F.sum(c).alias(c) for c in sources])

    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(_folded)

    spelt = spelt.select("*", fold("city").alias("city_key"), fold("in_state").alias("state"))
    per_text = spelt.groupBy("city_key", "state", "city").agg(*[F.sum(c).alias(c) for c in sources])
    rows = sum(F.col(c) for c in sources)
    per_name = per_text.groupBy("city_key", "state", norm_text("city").alias("name")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum(rows).alias("rows"), *[F.sum(c).alias(c) for c in sources]
    )
    return per_name.groupBy("city_key", "state").agg(
        F.min(F.struct(-F.col("rows"), "name"))["name"].alias("city_name"),
        F.sum("spellings").alias("spellings"),
        *[F.sum(c).alias(c) for c in sources],
    )
