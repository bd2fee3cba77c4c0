"""Named queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries that wrap a whole job run it in a new warehouse under the shared scratch directory and
read back its output. Each group has a matching `*_sql` module with equivalent DuckDB queries,
where the logic can be expressed in SQL, and the tests compare the two results.
"""
