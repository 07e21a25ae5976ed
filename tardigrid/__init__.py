"""Batch and streaming analytics for public-transport vehicle reports, on Apache Spark."""
