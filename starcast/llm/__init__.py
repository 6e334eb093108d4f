"""Text corpus preprocessing for language model training: extract, filter, deduplicate, redact, tokenize and pack.

An operator that adds a column overwrites any input column of the same name and leaves other columns unchanged.
"""
