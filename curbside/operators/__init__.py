"""DataFrame operators of the request analysis."""
