"""Taxi data jobs, with one subpackage per domain.

In each subpackage, the transformation modules take and return DataFrames, ``queries`` runs them on a
directory of Parquet tables through ``(spark, data_dir)`` functions, and ``sql`` provides independent
reference implementations for the tests.
"""
