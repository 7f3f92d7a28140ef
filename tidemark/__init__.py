"""tidemark: marketing engagement data on Spark.

Loads landed customer CSV and clickstream JSON into typed tables, checks their
quality, maintains a customer dimension and a click-event fact through
idempotent merges, publishes daily per-customer features with a feature catalog
and an audit trail, and reports on engagement. Every step is a DataFrame plan,
so the same code runs on a laptop and on a cluster.

Layout:
    functions/  Column expressions (text cleaning, URL parts, time arithmetic).
    operators/  DataFrame -> DataFrame building blocks (parsing, merges,
                sessions, features, reports).
    sources/    Table locations, atomic replace and append, landed files.
    plans/      Jobs: one function per published result, taking a SparkSession
                and the folder that holds the stored tables.
    streaming/  Structured Streaming forms of the ingest and monitoring jobs.
"""

__all__ = ["session", "schemas"]
