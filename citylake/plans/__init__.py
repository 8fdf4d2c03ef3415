"""Predefined queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Each ``*_sql`` module provides DuckDB SQL equivalents of the matching module's queries, used as a reference in tests.
"""
