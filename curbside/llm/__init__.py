"""Preparing text corpora for training language models: quality, duplicates, mixing, tokens.

Every operator takes DataFrames and returns DataFrames. ``jobs`` holds the
functions ``(spark, base_dir) -> DataFrame`` that apply them to the tables
``documents``, ``labels`` and ``embeddings`` of a folder.
"""
