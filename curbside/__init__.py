"""Ride-request analytics on Spark.

Finds when and where ride requests go unserved: cleans the raw request log,
derives time features, counts outcomes per time slot, hour, weekday and pickup
point, computes cancellation and no-car ratios, and builds an enriched
per-request table plus chart-ready summaries. Every step is a DataFrame
transformation built from native Spark expressions.
"""

__all__ = ["functions", "sources", "operators", "plans", "jobs", "streaming", "models"]
