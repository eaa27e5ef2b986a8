"""Batch jobs, with one package per domain.

Each package's modules take and return DataFrames. Its ``queries`` module binds them to source tables as functions of
``(spark, source)``, and its ``sql`` module provides equivalent DuckDB reference queries for the tests.
"""
