"""Predefined queries over a folder of input tables. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

Queries that write tables use a new scratch folder on each run, so they are safe to rerun.
To persist those tables, call the underlying job in :mod:`titlebridge.plans` or :mod:`titlebridge.streaming`.
"""
