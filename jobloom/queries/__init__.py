"""Predefined queries over a folder of tables.

Every public function in these modules takes ``(spark, folder)``, reads ``<folder>/<table>.parquet``
and returns a DataFrame. Queries that wrap a job run it end to end and write its outputs to a new
folder on the session's shared scratch storage.
"""
