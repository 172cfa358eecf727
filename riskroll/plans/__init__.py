"""Named jobs: each answers one question about the credit tables and returns a DataFrame.

Every job has a DataFrame-level function (tables in, result out) and a ``*_query(spark, base_dir)``
wrapper that reads the tables from a folder of Parquet files.
"""
