"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data use a new scratch directory, so the input directory is never modified.
Most modules have a companion ``*_sql`` module with equivalent queries in DuckDB SQL.
"""
