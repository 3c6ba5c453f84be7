"""statmart: turn published statistical tables into analysis-ready data marts on Spark.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions plus a few jobs that store tables.  Every step is a declarative
Spark plan, so Catalyst prunes columns, pushes filters into the Parquet scan
and keeps the per-row work inside whole-stage code generation.

Sub-packages
------------
``functions``  column expressions: period labels, industry labels, CSV text
``operators``  DataFrame transforms: the four refresh stages, revisions,
               totals, series analytics, reports, sketches, classifiers
``sources``    readers and writers: CSV, stored tables, landing folders,
               statistics API answers
``plans``      multi-step jobs: the daily full refresh and its variants
``streaming``  Structured Streaming versions of the incremental jobs
``jobs``       runnable entry points over a folder of source tables
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
