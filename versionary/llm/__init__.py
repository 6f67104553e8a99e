"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them, with production
settings, to a folder of Parquet tables. Nothing outside this package imports it.
"""
