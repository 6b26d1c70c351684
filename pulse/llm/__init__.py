"""Operators for preparing language-model training text: deduplication, quality, mixing,
sharding, license scans, chat rendering and sub-word encoding.

Each operator takes DataFrames and column names and returns a DataFrame; ``queries`` holds
the jobs over a folder of tables.
"""
