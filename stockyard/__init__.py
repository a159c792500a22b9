"""stockyard: Spark-native analytics over daily stock prices and company lists.

The library reads delivered price and company data (Parquet tables or raw
CSV-style text lines), profiles and cleans it, and computes yearly stock
statistics, industry reports and shared multi-year trends.  Every operator is a
function from DataFrames to a DataFrame built from Spark's own DataFrame and
SQL functions, so the same code runs on a laptop or on a large cluster.

Subpackages:

* ``functions`` - column expressions (percent change, rounding, parsing).
* ``sources``   - readers for tables and delivered text files, writers, catalog tables.
* ``operators`` - cleaning, joins, yearly/industry/trend aggregations, profiling.
* ``plans``     - end-to-end jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming versions of ingest and the reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
