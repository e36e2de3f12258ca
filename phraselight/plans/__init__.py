"""Predefined query plans over a directory of crawl tables. Each takes `(spark, data_dir)`.

`inputs` defines the table schemas. Each plan module has a matching `_sql` module of DuckDB
reference queries, which the tests use to verify the results.
"""
