"""Prepare text for training language models: extract, identify, filter, score, deduplicate, tokenize and pack.

Operators take and return DataFrames. They read only their documented columns, so extra columns never cause name
collisions. Text is never truncated, null text is treated as an empty string, and empty input produces empty output.
Nothing else in the library depends on this package.
"""
