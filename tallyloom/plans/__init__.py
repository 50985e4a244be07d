"""Queries and jobs, organised into one package per domain.

A *query* takes ``(spark, folder)``, reads Parquet tables from the folder and returns a DataFrame.
A ``run_*`` *job* takes file paths, publishes several tables and returns them by name. Each
package's ``sql`` module holds independent DuckDB reference queries used by the tests.
"""
