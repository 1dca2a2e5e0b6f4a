"""checkmart: restaurant point-of-sale analytics on Spark.

The package turns raw guest-check JSON documents and the landed flat lake into
a star schema, revenue reports and data-quality results, and offers reusable
DataFrame operators (deduplication, pivot, unpivot, schema-aligning union,
date spines, table comparison) that run at cluster scale.

Subpackages:

* ``sources``   reading and writing: documents, the lake, the API log, catalog scans
* ``plans``     the jobs: flattening, staging, dimensions, fact, reports, analytics
* ``operators`` reusable table transforms, row-level data tests and metric rules
* ``functions`` column expressions (surrogate keys, safe arithmetic, URL parts, ...)
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "plans", "operators", "functions", "streaming"]
