"""Keyed stream enrichment and routing on Spark.

Changelog topics are folded into latest-value tables, each order is joined to
the product that was current under its record key, the enriched orders are
re-keyed by product id, addressed to the endpoint current under that key and
counted per endpoint.  Every job is a plain function from DataFrames (or a
table folder) to a DataFrame, usable in batch and, where it makes sense, in
Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
