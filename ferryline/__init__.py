"""ferryline: move warehouse extracts into published Parquet tables and audit table access.

The library is a set of plain functions over Spark DataFrames.  Callers bring
the session, the input tables and the storage roots; every job runs as
DataFrame/SQL plans on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
