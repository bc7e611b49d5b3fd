"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write use a new store in the shared scratch directory, which is initialized from the input tables
and never modifies them. Each module has a companion ``_sql`` module with equivalent DuckDB SQL, written for
clarity rather than scale; the tests validate the queries against this reference.
"""
