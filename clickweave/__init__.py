"""clickweave: web and product event analytics on Spark.

Events arrive as HTTP request bodies, stream messages and CSV files. They are
mapped to one raw event shape, checked against a contract, split into valid and
invalid rows, deduplicated by delivery identity, enriched, and rolled up into
five daily marts plus dashboard, chart, data-quality and request-latency
queries. Every operator is a DataFrame transformation made of Spark built-ins,
shared by batch jobs and Structured Streaming.
"""

__all__ = ["config", "schemas"]
