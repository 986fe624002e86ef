"""Products bought together, and recommendations drawn from those pairs.

Pair counts are exact. A large basket, or a product that very many customers
bought, is dealt out in slices in proportion to its size, so that no task
has to expand all of it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import valid_order
from tidemark.session import ensure_checkpoint_dir

# Products of one basket, and customers of one product, in a slice.
BASKET_SLICE = 200
PRODUCT_SLICE = 100_000
# Partners of one product that are read at a time.
LIST_PIECE = 10


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def baskets(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ``order_id, product_id`` of valid orders (units of one product count once)."""
    valid = orders.where(valid_order()).select("order_id")
    return items.select("order_id", "product_id").join(valid, "order_id", "left_semi").distinct()


def _slices(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``key, slices``: into how many slices of about ``size`` rows each key is dealt."""
    return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("slices"))


def _own_slice(member: str):
    return F.pmod(F.xxhash64(member), F.col("slices")).cast("int").alias("slice")


def _every_slice():
    return F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")


def pair_counts(basket_rows: DataFrame, min_orders: int = 2, slice_size: int = BASKET_SLICE) -> DataFrame:
    """``product_a, product_b, pair_orders`` for ``a < b`` occurring in at least ``min_orders`` baskets.

    Products in fewer baskets than that are left out first; no pair of
    theirs can count.
    """
    often = basket_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    rows = basket_rows.join(often.select("product_id"), "product_id")
    rows = rows.join(_slices(rows, "order_id", slice_size), "order_id")
    # A fixed partition count: each row meets every other row of its basket,
    # so partitions must not be coalesced by the basket rows' size.
    tasks = _tasks(basket_rows)
    a = rows.select("order_id", _own_slice("product_id"), F.col("product_id").alias("product_a"))
    b = rows.select("order_id", _every_slice(), F.col("product_id").alias("product_b"))
    return (
        a.repartition(tasks, "order_id", "slice")
        .join(b, ["order_id", "slice"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )


def bought_together(items: DataFrame, orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Product pairs with shared-order count, support, both confidences and lift."""
    rows = baskets(items, orders)
    n_baskets = float(rows.select("order_id").distinct().count())
    per_product = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pair_counts(rows, min_orders)
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    joined = pairs.join(na, "product_a").join(nb, "product_b")
    support = F.col("pair_orders") / F.lit(n_baskets)
    return joined.select(
        "product_a",
        "product_b",
        "pair_orders",
        support.alias("support"),
        (F.col("pair_orders") / F.col("n_a")).alias("confidence_ab"),
        (F.col("pair_orders") / F.col("n_b")).alias("confidence_ba"),
        (support / ((F.col("n_a") / F.lit(n_baskets)) * (F.col("n_b") / F.lit(n_baskets)))).alias("lift"),
    )


def recommend_products(items: DataFrame, orders: DataFrame, k: int = 5, min_orders: int = 2) -> DataFrame:
    """Per customer, the ``k`` unbought products most often bought with what they bought.

    Score of product q for customer c is the sum of pair counts between q
    and the products c bought. Very many customers share a few products that
    have very many partners. So of each customer's product with the most
    partners, only the best partners are read: one for each product that the
    customer has, and ``k`` more. A product behind those, if it is no partner of
    the customer's other products, has ``k`` unbought ones before it.
    """
    valid = orders.where(valid_order()).select("order_id", "customer_id")
    bought = items.select("order_id", "product_id").join(valid, "order_id").select("customer_id", "product_id").distinct()
    pairs = pair_counts(baskets(items, orders), min_orders)
    both_ways = pairs.select(F.col("product_a").alias("p"), F.col("product_b").alias("q"), "pair_orders").unionByName(
        pairs.select(F.col("product_b").alias("p"), F.col("product_a").alias("q"), "pair_orders")
    )
    best_first = Window.partitionBy("p").orderBy(F.col("pair_orders").desc(), F.col("q").asc())
    ensure_checkpoint_dir(items.sparkSession)
    partners = both_ways.withColumn("place", F.row_number().over(best_first)).checkpoint()

    lists = partners.groupBy("p").agg(F.count(F.lit(1)).alias("length"))
    # What else each customer bought has no partners and so is never recommended.
    buyers = bought.withColumnRenamed("product_id", "p").join(lists, "p").checkpoint()
    longest = buyers.groupBy("customer_id").agg(F.max(F.struct("length", "p")).alias("longest"), F.count(F.lit(1)).alias("products"))
    longest = longest.select("customer_id", F.col("longest.p").alias("main"), F.least("longest.length", F.col("products") + k).alias("depth"))

    # All partners of the other products, with what the main product adds to their scores.
    others = buyers.join(longest, "customer_id").where(F.col("p") != F.col("main")).select("customer_id", "main", "p")
    slices = _slices(others, "p", PRODUCT_SLICE)
    partial = (
        others.join(slices, "p")
        .select("customer_id", "main", "p", _own_slice("customer_id"))
        .repartition(_tasks(bought), "p", "slice")
        .join(partners.join(slices, "p").select("p", "q", "pair_orders", _every_slice()), ["p", "slice"])
        .where(F.col("q") != F.col("main"))
        .groupBy("customer_id", "main", "q")
        .agg(F.sum("pair_orders").alias("score"))
    )
    added = partners.select(F.col("p").alias("main"), "q", "pair_orders")
    whole = partial.join(added, ["main", "q"], "left").select(
        "customer_id", "q", (F.col("score") + F.coalesce("pair_orders", F.lit(0))).alias("score")
    )
    # The main product's best partners, met piece by piece so that no list is read further than needed.
    piece = F.floor((F.col("place") - 1) / LIST_PIECE)
    pieces = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("depth") - 1) / LIST_PIECE)))
    best = (
        longest.select("customer_id", F.col("main").alias("p"), "depth", pieces.alias("piece"))
        .join(partners.withColumn("piece", piece), ["p", "piece"])
        .where(F.col("place") <= F.col("depth"))
        .select("customer_id", "q", F.col("pair_orders").alias("score"))
    )
    # Where both have a product, the whole score is the higher one.
    scores = (
        whole.unionByName(best)
        .groupBy("customer_id", "q")
        .agg(F.max("score").alias("score"))
        .join(buyers.select("customer_id", F.col("p").alias("q")), ["customer_id", "q"], "left_anti")
    )
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("q").asc())
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "customer_id", F.col("rank").cast("int").alias("rank"), F.col("q").alias("product_id"), F.col("score").cast("bigint")
    )


def basket_rules(items: DataFrame, orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """What is bought along with any set of products that at least ``min_orders`` baskets hold together.

    The sets are found by FP-growth, which deals the baskets out by product.
    Their number can double with each product that such baskets share, so
    ``min_orders`` should rise with the data.
    """
    rows = baskets(items, orders)
    ensure_checkpoint_dir(rows.sparkSession)
    per_product = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # Products in fewer baskets are in no such set; the baskets still count.
    often = rows.join(per_product.where(F.col("n") >= min_orders).select("product_id"), "product_id")
    transactions = often.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    n_baskets, n_transactions = rows.select("order_id").distinct().count(), transactions.count()
    growth = FPGrowth(minSupport=min(1.0, (min_orders - 0.5) / max(1, n_transactions)), numPartitions=_tasks(rows))
    found = growth.fit(transactions).freqItemsets.where(F.col("freq") >= min_orders)
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")).checkpoint()
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("given"), "consequent", "n")
    given = sets.select(F.col("items").alias("given"), F.col("n").alias("n_given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n") / F.col("n_given")
    return rules.join(given, "given").join(alone, "consequent").select(
        F.array_join("given", ",").alias("antecedent"),
        F.size("given").alias("product_count"),
        "consequent",
        F.col("n").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / F.lit(float(max(1, n_baskets))))).alias("lift"),
    )
