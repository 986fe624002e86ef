"""Every query with check SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import compare, duckdb_connection
from tidemark.plans import assistant_jobs, incremental_jobs, load_jobs, ml_jobs, quality_jobs, warehouse_jobs
from tidemark.check_sql import check_sql

JOB_MODULES = (warehouse_jobs, ml_jobs, quality_jobs, load_jobs, incremental_jobs, assistant_jobs)
CHECKS = check_sql()


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def test_every_check_has_a_job():
    for name in CHECKS:
        assert job(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_check_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    con = duckdb_connection(data_dir)
    assert compare(job(name)(spark, data_dir), CHECKS[name], con) == []
