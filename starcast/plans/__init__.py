"""Named queries, each a function that takes a SparkSession and a directory of input tables.

A module's `_sql` counterpart holds row-level reference implementations in DuckDB SQL, which are
not designed to scale. The tests compare the results of the two.
"""
