"""Operators that prepare text for training language models, as Spark jobs over whole tables.

Each module holds one operator; ``jobs`` applies them to a folder of Parquet tables.
"""
