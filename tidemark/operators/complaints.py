"""What buyers complain about: the words that poor reviews of a category have more often than its other reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.retrieval import tokens

POOR_SCORE = 2


def complaint_terms(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Terms of poor reviews per product category, with how much more often poor reviews have them.

    A repeated review row counts once, a term once per review, and a review
    once for every category in its order. Terms are counted before they meet
    their category's totals, so a category with most reviews is no burden.
    """
    written = reviews.where("review_message is not null").distinct().select(
        "order_id", (F.col("review_score") <= POOR_SCORE).alias("is_poor"), F.array_distinct(tokens("review_message")).alias("terms")
    )
    sold = items.select("order_id", "product_id").distinct().join(products.select("product_id", "product_category_name"), "product_id", "left")
    categories = sold.select("order_id", F.coalesce("product_category_name", F.lit("unknown")).alias("category")).distinct()
    reviewed = written.join(categories, "order_id")
    totals = reviewed.groupBy("category").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("is_poor").alias("poor"))
    terms = (
        reviewed.select("category", "is_poor", F.explode("terms").alias("term"))
        .groupBy("category", "term")
        .agg(F.count_if("is_poor").alias("poor_reviews"), F.count(F.lit(1)).alias("all_reviews"))
        .where("poor_reviews > 0")
    )
    lift = (F.col("poor_reviews") / F.col("poor")) / (F.col("all_reviews") / F.col("reviews"))
    return terms.join(totals, "category").select("category", "term", "poor_reviews", "all_reviews", lift.alias("lift"))
