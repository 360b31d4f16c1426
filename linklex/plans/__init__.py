"""Predefined queries over a site's tables.

Each query is a function of ``(spark, site_dir)`` that returns a DataFrame. Queries that write
files, tables or models also accept ``work_dir``; if it is omitted, output goes to a temporary
directory that lasts for the lifetime of the application. Where a query can be expressed in plain
SQL, a constant next to it holds the DuckDB reference query, and the tests compare the two results.
"""
