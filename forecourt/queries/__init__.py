"""Ready-to-run jobs over a directory of the dealership network's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use their
own sandbox lake, so they never modify a production table. Each module has a companion ``*_sql.py``
with equivalent DuckDB SQL, and the tests compare the results of the two.
"""
