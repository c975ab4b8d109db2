"""Named queries over a data directory that contains one ``<table>.parquet`` per table.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job
or a stream write to a new scratch directory; call the job directly to keep its outputs.

Each ``<topic>_sql`` module is a DuckDB SQL reference implementation of the queries in ``<topic>``.
It is written for clarity rather than scale, and the tests compare the results of the two.
"""
