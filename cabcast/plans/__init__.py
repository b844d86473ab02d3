"""Composed jobs and the named queries.

Each named query is a function of ``(spark, data_dir)``: it reads the input
tables ``<data_dir>/<table>.parquet`` with declared schemas and returns a lazy
DataFrame.  Jobs that store tables write them to a fresh folder on the
session's shared storage (see ``cabcast.sources.store.default_store_root``).
"""
