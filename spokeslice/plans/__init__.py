"""Batch analyses, organised as one package per domain.

In each package, the analysis modules contain DataFrame transformations, ``queries`` binds them to a directory of input
tables, and ``sql`` defines equivalent SQL queries that the tests run on DuckDB.
"""
