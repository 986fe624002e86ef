"""DataFrame-in, DataFrame-out building blocks.

``staging`` (row-preserving clean-up), ``marts`` (dimensions, facts, revenue
marts), ``features`` (lifetime value, churn gap, monthly series), ``kpis``
(documented KPIs and business answers), ``basket`` (pairs and
recommendations), ``geography`` (revenue by zip prefix), ``model_inputs``
and ``models`` (MLlib forests and metrics), ``profiling`` and ``quality``
(profiles and data checks), ``incremental`` (merges, high-water marks,
partition upserts), ``retrieval`` and ``assistant`` (indexing, search and
answers). The ``.sql`` files beside them state the same results for DuckDB
and are used by the tests.
"""
