"""Predefined queries over a directory of the shop's Parquet tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write
output use new directories under ``spark.checkpoint.dir``; call the jobs in ``topicrec.plans`` to
choose the output paths.

Where a query can be expressed in SQL, a ``*_SQL`` constant next to it holds the DuckDB equivalent,
and the tests compare the two results.
"""
