"""Raw marketplace exports: fixed schemas and readers.

Nothing is inferred. Every raw table has one declared schema; a file whose
columns or types differ is rejected with the table's name, so a changed
export fails loudly instead of silently loading shifted columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw exports, in file column order.
RAW_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date string, price decimal(18,2), freight_value decimal(18,2)"
    ),
    "order_payments": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value decimal(18,2)"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    "products": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "category_translation": "product_category_name string, product_category_name_english string",
    "geolocation": (
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
}

# The nine tables of the raw layer, in load order.
RAW_TABLES = tuple(RAW_SCHEMAS)

# Feeds and knowledge-base inputs that are read but not part of the raw layer.
FEED_SCHEMAS: dict[str, str] = {
    "order_updates": RAW_SCHEMAS["shop_orders"] + ", batch_id bigint, received_at timestamp_ntz",
    "doc_files": "source string, text string, modified_at timestamp_ntz",
    "questions": "question_id bigint, question string, asked_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

ALL_SCHEMAS = {**RAW_SCHEMAS, **FEED_SCHEMAS}

# Text columns that may hold line breaks inside one value (CSV needs multiLine).
FREE_TEXT_TABLES = frozenset({"order_reviews", "doc_files", "questions"})


class SchemaMismatch(ValueError):
    """A source file does not have its table's declared columns and types."""


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(ALL_SCHEMAS[name])


def _signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema and return it with lower-case names."""
    expected = _signature(schema_of(name))
    found = _signature(df.schema)
    if found != expected:
        raise SchemaMismatch(f"table {name}: expected columns {expected}, found {found}")
    return df.toDF(*[c for c, _ in expected])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table (Parquet) from ``data_dir`` and validate its schema."""
    return validate_schema(spark.read.parquet(table_path(data_dir, name)), name)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read headered CSV.

    With a schema nothing is inferred; without one the types are inferred
    (for profiling unknown files). ``multi_line`` keeps quoted line breaks
    inside one field but stops Spark from splitting a file across tasks, so
    it is only worth it for free-text tables.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
