"""One function per named query: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding ``{table}.parquet`` for the review-site tables. Each module also
holds reference SQL (DuckDB dialect, tables as views under their own names) for the queries
whose result can be stated in SQL; the test-suite compares the two.
"""
