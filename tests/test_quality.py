"""Profiling and data-check operators."""

from pyspark.sql import functions as F

from tidemark.operators import profiling, quality
from tidemark.plans import quality_jobs


def test_approximate_distinct_counts_are_within_five_percent(spark, data_root):
    tables = quality_jobs.raw_tables(spark, str(data_root / "sf0.01"))
    exact = {(r.table_name, r.column_name): r.distinct_count for r in profiling.profile_columns(tables).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in profiling.approx_distinct_profile(tables).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key
        assert (approx[key] == 0) == (n == 0), key


def test_declared_checks_count_55():
    rules = quality_jobs.declared_checks()
    assert len(rules) == 55 and len(set(rules)) == 55


def test_checks_on_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (2, None), (3, "A"), (3, "A ")], "id long, name string"
    )
    got = {(r.column_name, r.rule): (r.failures, r.passed) for r in quality.run_checks(
        {"t": df}, [("t", "id", "not_null"), ("t", "id", "unique"), ("t", "name", "not_null"), ("t", "name", "unique")]
    ).collect()}
    assert got == {
        ("id", "not_null"): (1, False),
        ("id", "unique"): (2, False),
        ("name", "not_null"): (1, False),
        ("name", "unique"): (0, True),
    }
    repeated = {(r.value, r.occurrences) for r in quality.repeated_values("t", df, "id").collect()}
    assert repeated == {("1", 2), ("3", 2)}


def test_nulls_rank_by_count_then_position(spark):
    df = spark.createDataFrame([(None, None, 1), (None, 2, None), (1, 3, None)], "a int, b int, c int")
    got = [(r.rank, r.column_name, r.null_count) for r in profiling.profile_nulls({"t": df}, top=2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "c", 2)]


def test_verify_reports_unreadable_tables(spark):
    good = spark.range(12)

    def broken():
        raise RuntimeError("table is gone")

    got = {r.table_name: tuple(r)[1:] for r in quality.verify_tables(spark, {"good": lambda: good, "bad": broken}).collect()}
    assert got == {"good": (True, 12, 5), "bad": (False, None, None)}


def test_freshness_statuses(spark):
    import datetime as dt

    as_of = dt.datetime(2024, 3, 1)
    stamps = spark.createDataFrame([("2024-02-29 12:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    (r,) = quality.source_freshness(stamps, "t", as_of, "feed").collect()
    assert (r.status, r.age_hours) == ("pass", 12.0)
    (w,) = quality.source_freshness(stamps, "t", dt.datetime(2024, 3, 1, 18), "feed").collect()
    assert w.status == "warn"
    (e,) = quality.source_freshness(stamps.where(F.lit(False)), "t", as_of, "feed").collect()
    assert (e.status, e.max_loaded_at) == ("error", None)


def test_estimates_count_empty_strings_and_one_zero(spark):
    df = spark.createDataFrame([("", 0.0, None), ("", -0.0, None), (" ", 1.5, None)], "a string, b double, c string")
    found = profiling.approx_distinct_profile({"t": df}).collect()
    assert [(r.column_name, r.row_count, r.approx_distinct) for r in found] == [("a", 3, 2), ("b", 3, 2), ("c", 3, 0)]
    none = profiling.approx_distinct_profile({"t": df.where("b > 2")}).collect()
    assert [(r.row_count, r.approx_distinct) for r in none] == [(0, 0)] * 3
