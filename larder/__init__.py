"""larder: Spark-native loading, cleaning and profiling of product-catalogue dumps.

The library turns raw catalogue exports into layered tables (bronze revision
log, typed silver snapshot, gold aggregates) and profiles their quality.
Every operator is a plain function over DataFrames built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work.

Subpackages:
    functions  column expressions (sentinels, lenient casts, list items, ...)
    operators  DataFrame -> DataFrame steps (cleaning, dedup, merge, profile, gold)
    sources    export-file parsing, Parquet staging and the layer-table store
    plans      composed jobs: bronze loads, silver builds, gold refresh, profiling
    streaming  Structured Streaming variants of the ingest and silver jobs
"""

__version__ = "0.1.0"
