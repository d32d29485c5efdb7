"""Jobs and reports exposed as functions that take a SparkSession and a source table directory.

Source tables are read-only. Queries that write use their own temporary store and return the stored
rows. Where a result can be expressed in SQL, a constant next to the query holds the DuckDB
reference SQL for the default arguments; the tests compare the two results.
"""
