"""Basket rules, complaint terms, cities and category forecasts on small examples and by their laws."""

import datetime as dt
import random
from itertools import combinations

import pytest

from tidemark.operators import basket, complaints, geography
from tidemark.plans.inputs import Inputs


def test_basket_rules_against_every_set(spark):
    rng = random.Random(7)
    held = {f"o{i}": set(rng.sample("abcdefg", rng.randint(1, 5))) for i in range(25)}
    items = spark.createDataFrame([(o, p) for o, products in held.items() for p in products for _ in range(2)] + [("void", "a"), ("void", "b")], "order_id string, product_id string")
    orders = spark.createDataFrame([(o, "delivered") for o in held] + [("void", "canceled")], "order_id string, order_status string")

    def count(products):
        return sum(products <= h for h in held.values())

    expected = {}
    for n in range(2, 6):
        for together in map(set, combinations("abcdefg", n)):
            if count(together) >= 2:
                for q in together:
                    given = together - {q}
                    confidence = count(together) / count(given)
                    expected[",".join(sorted(given)), q] = (n - 1, count(together), pytest.approx(confidence), pytest.approx(confidence * len(held) / count({q})))
    found = basket.basket_rules(items, orders).collect()
    assert {(r.antecedent, r.consequent): (r.product_count, r.basket_count, r.confidence, r.lift) for r in found} == expected
    assert basket.basket_rules(items, orders.where("order_id = 'o1'")).count() == 0
    assert basket.basket_rules(items, orders.limit(0)).count() == 0


def test_rules_of_one_product_are_the_pairs(spark, data_root):
    i = Inputs(spark, str(data_root / "sf0.01"))
    pairs = basket.bought_together(i.items, i.orders).collect()
    both_ways = {(r.product_a, r.product_b): (r.pair_orders, pytest.approx(r.confidence_ab)) for r in pairs}
    both_ways |= {(r.product_b, r.product_a): (r.pair_orders, pytest.approx(r.confidence_ba)) for r in pairs}
    rules = basket.basket_rules(i.items, i.orders).where("product_count = 1").collect()
    assert {(r.antecedent, r.consequent): (r.basket_count, r.confidence) for r in rules} == both_ways


def test_complaints_of_a_worked_example(spark):
    schema = "review_id string, order_id string, review_score long, review_message string"
    reviews = [("r1", "o1", 1, "Late, LATE box"), ("r1", "o1", 1, "Late, LATE box"), ("r2", "o2", 5, "late but fine"), ("r3", "o2", 2, "?"), ("r4", "none", 1, "late"), ("r5", "o1", 1, None)]
    items = spark.createDataFrame([("o1", "p1"), ("o1", "gone"), ("o2", "p1")], "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    found = complaints.complaint_terms(spark.createDataFrame(reviews, schema), items, products).collect()
    assert {(r.category, r.term): (r.poor_reviews, r.all_reviews, round(r.lift, 6)) for r in found} == {
        ("toys", "late"): (1, 2, 0.75), ("toys", "box"): (1, 1, 1.5), ("unknown", "late"): (1, 1, 1.0), ("unknown", "box"): (1, 1, 1.0),
    }


def test_cities_are_one_whatever_their_spelling(spark):
    def places(name, rows):
        return spark.createDataFrame(rows, f"{name}_city string, {name}_state string")

    found = geography.city_dimension(
        places("customer", [("São  Paulo", "SP"), (" são paulo ", "sp"), ("são paulo", "SP"), ("Rio", "RJ")]),
        places("seller", [("SAO\u00a0PAULO", "SP "), ("rio", "SP")]),
        places("geolocation", [("sa\u0303o paulo", "SP")] * 3),
    ).collect()
    assert {(r.city_key, r.state): tuple(r)[2:] for r in found} == {
        ("sao paulo", "sp"): ("sa\u0303o paulo", 5, 3, 1, 3), ("rio", "rj"): ("rio", 1, 1, 0, 0), ("rio", "sp"): ("rio", 1, 0, 1, 0),
    }
