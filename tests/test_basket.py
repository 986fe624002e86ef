"""Exact pair counts, whatever the slice size, against brute force."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import basket


def brute_pairs(rows, min_orders):
    baskets = {}
    for order, product in rows:
        baskets.setdefault(order, set()).add(product)
    counts = Counter()
    for products in baskets.values():
        for a, b in itertools.combinations(sorted(products), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("slice_size", [1, 2, 3, 5, 200])
def test_pair_counts_match_brute_force(spark, slice_size):
    rng = random.Random(slice_size)
    rows = []
    for order in range(60):
        size = rng.choice([1, 2, 2, 3, 4, 8, 12])
        rows += [(f"o{order:03d}", f"p{rng.randrange(15):02d}") for _ in range(size)]
    rows += [("big", f"p{i:02d}") for i in range(15)]  # one basket holding every product
    df = spark.createDataFrame(rows, "order_id string, product_id string").distinct()
    got = {(r.product_a, r.product_b): r.pair_orders for r in basket.pair_counts(df, 2, slice_size).collect()}
    assert got == brute_pairs(set(rows), 2)


def test_recommendations_skip_bought_products(spark):
    from tidemark.operators.staging import stg_order_items, stg_orders
    from tidemark.sources.raw import schema_of

    orders = [(f"o{i}", c, "delivered", "2022-01-01 00:00:00", None, None, None, "2022-01-09 00:00:00")
              for i, c in enumerate(["c1", "c2", "c3", "c4"])]
    items = [("o0", 1, "a"), ("o0", 2, "b"), ("o1", 1, "a"), ("o1", 2, "b"), ("o2", 1, "a"), ("o2", 2, "c"),
             ("o3", 1, "a"), ("o3", 2, "c")]
    from decimal import Decimal
    o = stg_orders(spark.createDataFrame(orders, schema_of("shop_orders")))
    it = stg_order_items(spark.createDataFrame([(oid, n, p, "s", "x", Decimal("1.00"), Decimal("0.00")) for oid, n, p in items],
                                               schema_of("order_items")))
    got = {(r.customer_id, r.rank): (r.product_id, r.score) for r in basket.recommend_products(it, o).collect()}
    assert got == {("c1", 1): ("c", 2), ("c2", 1): ("c", 2), ("c3", 1): ("b", 2), ("c4", 1): ("b", 2)}


def test_recommendations_match_brute_force_and_read_few_partners(spark, monkeypatch):
    monkeypatch.setattr(basket, "LIST_PIECE", 3)
    rng = random.Random(8)
    # "p00" is in most baskets, so that it has by far the most partners.
    rows = {(f"o{o:03}", f"c{rng.randrange(60):02}", p) for o in range(260) for p in ["p00"] * (o % 5 > 0) + [f"p{int(rng.random() ** 2 * 40):02}" for _ in range(rng.choice([0, 1, 1, 3]))]}
    customer_of = {o: c for o, c, _ in sorted(rows)}
    orders = spark.createDataFrame([(o, c, "delivered") for o, c in customer_of.items()], "order_id string, customer_id string, order_status string")
    items = spark.createDataFrame([(o, p) for o, _, p in rows], "order_id string, product_id string")
    bought, expected = {}, {}
    for o, _, p in rows:
        bought.setdefault(customer_of[o], set()).add(p)
    pairs = brute_pairs({(o, p) for o, _, p in rows}, 2)
    for c, products in bought.items():
        scores = Counter()
        for (a, b), n in pairs.items():
            scores[b] += n * (a in products and b not in products)
            scores[a] += n * (b in products and a not in products)
        best = sorted((-n, q) for q, n in scores.items() if n)[:5]
        expected |= {(c, rank): (q, -n) for rank, (n, q) in enumerate(best, 1)}
    found = basket.recommend_products(items, orders)
    assert {(r.customer_id, r["rank"]): (r.product_id, r.score) for r in found.collect()} == expected


def test_recommendations_read_sales_once(spark, tmp_path):
    sales = [("o1", "c1", "a"), ("o1", "c1", "b"), ("o2", "c2", "a"), ("o2", "c2", "b"), ("o3", "c3", "a"), ("o3", "c3", "alone"),
             ("o4", None, "b"), ("o5", "c5", None), (None, "c6", "a"), ("o7", "c7", "a"), ("o7", "c7", "a")]
    spark.createDataFrame(sales, "order_id string, customer_id string, product_id string").write.parquet(f"{tmp_path}/sales")
    items = spark.read.parquet(f"{tmp_path}/sales")
    orders = items.select("order_id", "customer_id", F.lit("delivered").alias("order_status")).distinct()
    found = basket.recommend_products(items, orders)
    assert {(r.customer_id, r["rank"], r.product_id, r.score) for r in found.collect()} == {("c3", 1, "b", 2), (None, 1, "a", 2), ("c7", 1, "b", 2)}
    # What customers bought is joined and stored before, not again for each use.
    assert not found.inputFiles()
