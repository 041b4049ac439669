"""courtflow: point-by-point tennis analytics on Apache Spark.

The package turns raw match files into a point table, rebuilds and checks
scores, trains and evaluates a point-outcome model with MLlib, and prices
every point (point, game, set and match win chances) in batch or as a
Structured Streaming job.  Every job is a chain of DataFrame transformations
so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
