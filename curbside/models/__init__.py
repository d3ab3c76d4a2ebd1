"""Models of the request outcomes: failure risk, hour clusters and demand forecasts.

Each model trains on an aggregate of the requests (one row per cell of its
features), built with map-side combining, so training cost does not grow with
the number of requests.
"""
