"""tidemark: revenue analytics for a marketplace, written as Spark DataFrame jobs.

The package turns raw marketplace exports (orders, items, payments, reviews,
customers, sellers, products, category names, zip-code coordinates) into
staged views, dimensions, facts, revenue marts, feature tables, KPIs,
trained MLlib models and a retrieval-based question answering batch job.

Layout:

* ``sources``   - fixed raw schemas, readers and the warehouse layers that
                  jobs publish into.
* ``functions`` - shared column expressions (valid-order rule, text
                  normalisation, month and day arithmetic, tokenising).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - runnable jobs that read a data folder, compose operators
                  and publish results.
* ``streaming`` - the Structured Streaming job that keeps the sales fact
                  current from the order change feed.
"""

from tidemark.session import cluster_settings, ensure_checkpoint_dir, local_session

__all__ = ["cluster_settings", "ensure_checkpoint_dir", "local_session"]
