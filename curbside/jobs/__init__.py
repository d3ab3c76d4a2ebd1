"""Jobs of the request analysis: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the dispatch system's tables as ``<name>.parquet``.
"""
