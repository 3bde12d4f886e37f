"""Entry points for all jobs and reports. Each takes (spark, export) and returns its result.

`export` is a directory with one Parquet file per table (see `tarn.sources.export`). Jobs that write
run on a working copy and return the data they wrote. They use the fixed arguments in
`tarn.queries.arguments`, so results are deterministic for a given export.

Companion `_sql` modules define the equivalent DuckDB reference queries used by the tests.
"""
