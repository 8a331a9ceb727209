"""marketlake: a Spark-native pipeline for marketplace retail analytics.

Raw marketplace tables are staged, profiled, cleaned and validated, modelled
into a star schema and turned into sales, delivery, payment, segmentation,
experiment and forecast reports.  Every step is a DataFrame function, so the
whole pipeline runs as Spark jobs and scales with the cluster.

Sub-packages:

* ``functions``  -- column expressions (text normalisation, strict timestamp
  parsing, rounding rules, calendar attributes).
* ``operators``  -- reusable DataFrame operators (keep-first deduplication,
  dense surrogate keys, validation rules, imputation, exact quantiles,
  profiling primitives).
* ``sources``    -- raw table reading, the staging layer and the table store.
* ``plans``      -- the jobs: cleaning, warehouse, reports, quality,
  profiling, analyses and the full refresh.
* ``streaming``  -- Structured Streaming versions of ingestion and cleaning.
"""

__version__ = "0.1.0"
