"""Built-in queries over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed
in SQL have a matching ``*_SQL`` constant with the DuckDB equivalent, and the tests compare the two.
"""
