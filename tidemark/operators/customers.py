"""How customers come back: cohorts, recency-frequency-spending scores and churn snapshots.

A hot customer is never gathered order by order: orders are first reduced to
one row per customer and month, and every later step works on those rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MONEY_TYPE, day_diff, month_start, ntz_lit, valid_order
from tidemark.operators.marts import items_per_order
from tidemark.session import ensure_checkpoint_dir

# Values are counted in ranges of this width, so that no task holds them all.
VALUE_RANGE = 1000
VALUE_TYPE = "decimal(38,6)"


def _month_index(month: str) -> Column:
    return F.year(month) * 12 + F.month(month)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of the persons first buying in a month who buy again in each later month.

    A person may own several customer ids; orders of unknown ids are left out.
    Months in which nobody of a cohort buys have a row too.
    """
    months = orders.where(valid_order()).select("customer_id", month_start("order_purchase_at").alias("month")).distinct()
    persons = (
        months.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    )
    cells = (
        persons.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", (_month_index("month") - _month_index("cohort_month")).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    cohorts = cells.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month_number", "active"))).alias("active"),
        F.max("month_number").alias("last_number"),
    )
    # One row per cohort month, so a single task can hold them.
    last_month = F.max(_month_index("cohort_month") + F.col("last_number")).over(Window.partitionBy(F.lit(0)))
    grid = cohorts.withColumn("last_number", last_month - _month_index("cohort_month")).select(
        "cohort_month", "active", F.explode(F.sequence(F.lit(0), F.col("last_number"))).alias("month_number")
    )
    size = F.element_at("active", F.lit(0))
    active = F.coalesce(F.try_element_at("active", F.col("month_number")), F.lit(0))
    return grid.select(
        "cohort_month",
        "month_number",
        size.alias("cohort_size"),
        active.cast("bigint").alias("active_customers"),
        (active.cast("double") / size.cast("double")).alias("retention_rate"),
    )


def _seconds(ts: str) -> Column:
    """Seconds since 1970 of a zone-less timestamp."""
    days = F.datediff(F.col(ts).cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), F.col(ts))


def fifth_bounds(values: DataFrame) -> dict[str, list]:
    """Per measure of ``values`` (measure, value), the values that end its first four fifths.

    Equal values are counted first; running totals are then taken over value
    ranges, and within each range, instead of over all values in one task.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.floor(F.col("value") / VALUE_RANGE).cast("bigint")
    )
    of_measure = Window.partitionBy("measure")
    before = of_measure.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("n")).select(
        "measure", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lower"), F.sum("n").over(of_measure).alias("total")
    )
    up_to = F.col("lower") + F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    running = counts.join(ranges, ["measure", "range"]).select("measure", "value", "total", up_to.alias("up_to"))
    ends = [F.min(F.when(F.col("up_to") * 5 >= F.col("total") * fifth, F.col("value"))) for fifth in range(1, 5)]
    return {row[0]: row[1] for row in running.groupBy("measure").agg(F.array(*ends)).collect()}


def rfm_segments(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and spending of every person, each scored from 1 to 5.

    The score is 1 plus the fifths of all persons that have a lower value, so
    equal values score alike and groups may differ in size.
    """
    per_customer = (
        orders.where(valid_order())
        .select("order_id", "customer_id", "order_purchase_at")
        .join(items_per_order(items).select("order_id", "items_value"), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.max("order_purchase_at").alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("items_value").alias("value"))
    )
    persons = (
        per_customer.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("last").alias("last_order_at"),
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_TYPE).alias("total_revenue"),
        )
    )
    ensure_checkpoint_dir(orders.sparkSession)
    persons = persons.checkpoint()
    measures = {"recency": _seconds("last_order_at"), "frequency": F.col("total_orders"), "monetary": F.col("total_revenue")}
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), v.cast(VALUE_TYPE).alias("value")) for m, v in measures.items()])
    bounds = fifth_bounds(persons.select(F.inline(pairs)))

    def score(measure: str) -> Column:
        passed = F.lit(1)
        for bound in bounds.get(measure, []):
            passed = passed + (measures[measure].cast(VALUE_TYPE) > F.lit(bound)).cast("int")
        return passed.cast("int").alias(f"{measure}_score")

    return persons.select("*", *[score(m) for m in measures])


def churn_snapshots(orders: DataFrame, items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """What was known of each customer at each month start, and whether they then stayed away.

    A customer's history only changes in months with orders. Each such month
    therefore gives the rows of all month starts after it, up to that of the
    next month with orders, whose first order also decides their label.
    """
    valid = orders.where(valid_order()).select("order_id", "customer_id", "order_purchase_at")
    latest = valid.agg(F.max("order_purchase_at")).first()[0] or dt.datetime(1970, 1, 1)
    last_cutoff = ntz_lit((latest - dt.timedelta(days=horizon_days)).strftime("%Y-%m-01 00:00:00")).cast("date")
    monthly = (
        valid.join(items_per_order(items).select("order_id", "items_value"), "order_id", "left")
        .groupBy("customer_id", month_start("order_purchase_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("items_value").alias("value"),
            F.min("order_purchase_at").alias("first"),
            F.max("order_purchase_at").alias("last"),
        )
    )
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_month = F.lead("month").over(by_month).cast("date")
    known = monthly.select(
        "customer_id",
        F.sum("orders").over(so_far).alias("total_orders"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast(MONEY_TYPE).alias("total_revenue"),
        F.min("first").over(so_far).alias("first"),
        "last",
        F.lead("first").over(by_month).alias("next_order_at"),
        F.add_months("month", 1).alias("from_cutoff"),
        F.least(next_month, last_cutoff).alias("to_cutoff"),
    )
    cutoffs = F.sequence("from_cutoff", "to_cutoff", F.expr("interval 1 month"))
    rows = known.where("from_cutoff <= to_cutoff").withColumn("cutoff", F.explode(cutoffs)).withColumn(
        "cutoff", F.col("cutoff").cast("timestamp_ntz")
    )
    stayed = F.col("next_order_at") < F.col("cutoff") + F.make_dt_interval(F.lit(horizon_days))
    return rows.select(
        "cutoff",
        "customer_id",
        "total_orders",
        "total_revenue",
        day_diff("cutoff", "last").alias("days_since_last_order"),
        day_diff("cutoff", "first").alias("customer_age_days"),
        F.when(stayed, 0).otherwise(1).alias("churn_label"),
    )


def with_spend(snapshots: DataFrame, orders: DataFrame, items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Add ``actual_spend``: the value of the customer's valid orders in the days from the cutoff on.

    An order counts for the few month starts that lie at most the horizon before it.
    """
    months_back = F.sequence(F.lit(0), F.lit(horizon_days // 28 + 1))
    bought = (
        orders.where(valid_order())
        .select("order_id", "customer_id", "order_purchase_at", F.explode(months_back).alias("back"))
        .withColumn("cutoff", F.add_months(month_start("order_purchase_at").cast("date"), -F.col("back")).cast("timestamp_ntz"))
        .where(F.col("order_purchase_at") < F.col("cutoff") + F.make_dt_interval(F.lit(horizon_days)))
        .join(items_per_order(items).select("order_id", "items_value"), "order_id")
    )
    spend = bought.groupBy("customer_id", "cutoff").agg(F.sum("items_value").alias("spend"))
    return snapshots.join(spend, ["customer_id", "cutoff"], "left").withColumn(
        "actual_spend", F.coalesce("spend", F.lit(0)).cast(MONEY_TYPE)
    ).drop("spend")


def customer_standing(orders: DataFrame, items: DataFrame) -> DataFrame:
    """What is known of every customer at the latest purchase, in the columns of ``churn_snapshots``."""
    valid = orders.where(valid_order()).select("order_id", "customer_id", "order_purchase_at")
    latest = valid.agg(F.max("order_purchase_at")).first()[0] or dt.datetime(1970, 1, 1)
    return (
        valid.join(items_per_order(items).select("order_id", "items_value"), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("items_value"), F.lit(0)).cast(MONEY_TYPE).alias("total_revenue"),
            day_diff(ntz_lit(latest), F.max("order_purchase_at")).alias("days_since_last_order"),
            day_diff(ntz_lit(latest), F.min("order_purchase_at")).alias("customer_age_days"),
        )
    )


def time_to_next_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How long persons wait until they order again, per state of the order that starts the wait.

    Waits that have not ended count as longer than the time they were observed
    (Kaplan-Meier estimate). A person's orders are put in sequence month by
    month, so that no task has to sort all orders of a very busy one.
    """
    persons = customers.select("customer_id", "customer_unique_id", "customer_state")
    kept = orders.where(valid_order()).select("order_id", "customer_id", "order_purchase_at").join(persons, "customer_id")
    kept = kept.withColumn("month", month_start("order_purchase_at"))
    latest = kept.agg(F.max("order_purchase_at").alias("latest"))
    in_month = Window.partitionBy("customer_unique_id", "month").orderBy("order_purchase_at", "order_id")
    months = kept.groupBy("customer_unique_id", "month").agg(F.min("order_purchase_at").alias("first"))
    next_first = F.lead("first").over(Window.partitionBy("customer_unique_id").orderBy("month"))
    months = months.select("customer_unique_id", "month", next_first.alias("next_month_first"))
    waits = (
        kept.withColumn("next", F.lead("order_purchase_at").over(in_month))
        .join(months, ["customer_unique_id", "month"])
        .join(F.broadcast(latest))
        .withColumn("next", F.coalesce("next", "next_month_first"))
        .select("customer_state", day_diff(F.coalesce("next", "latest"), "order_purchase_at").alias("days"), F.col("next").isNotNull().alias("ended"))
    )
    lengths = waits.groupBy("customer_state", "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("returned"))
    by_days = Window.partitionBy("customer_state").orderBy("days")
    at_risk = F.sum("waits").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = lengths.withColumn("at_risk", at_risk).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("customer_state", F.col("days").cast("int").alias("days"), "at_risk", "returned", share.alias("waiting_share"))


# Size of a day's sketch: 2**14 registers keep the error near 0.8%.
SKETCH_BITS = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """``day, customers``: a sketch of the customers with a valid order on each day, from which any span can be estimated."""
    valid = orders.where(valid_order()).select("customer_id", F.col("order_purchase_at").cast("date").alias("day"))
    return valid.groupBy("day").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def rolling_active_customers(days: DataFrame, spans: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Estimated customers of each day and the days before it, by joining the sketches of ``daily_customers``.

    The work depends on the number of days alone, not on the orders behind them.
    """
    last = days.agg(F.max("day").alias("last"))
    reached = days.join(F.broadcast(last)).select("customers", "last", F.col("day").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"))
    reached = reached.select("customers", "age", F.date_add("of", F.col("age")).alias("day"), "last").where("day <= last")
    found = reached.groupBy("day").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < span, F.col("customers")))).alias(f"active_{span}_days") for span in spans]
    )
    calendar = days.agg(F.sequence(F.min("day"), F.max("day")).alias("all")).select(F.explode("all").alias("day"))
    return calendar.join(found, "day", "left").select("day", *[F.coalesce(f"active_{span}_days", F.lit(0)).alias(f"active_{span}_days") for span in spans])
