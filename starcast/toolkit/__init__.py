"""Generic Spark utilities for large and skewed tables, independent of the ratings domain."""
