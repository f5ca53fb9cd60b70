"""End-to-end queries that compute a result from a directory of input tables in one call.

Each query takes ``(spark, data_dir)``. Queries that write tables also accept a ``target`` directory,
which defaults to a new scratch directory. Monetary amounts are returned as doubles.
"""
