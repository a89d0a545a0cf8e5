"""txwatch: transaction monitoring on Apache Spark.

Decodes JSON payment events, applies three per-account fraud rules (bursts of
activity in sliding windows, impossibly fast travel between successive
transactions, and small-small-large spending sequences) to historical tables
or live streams, and stores the resulting alerts idempotently.
"""

__all__ = ["config"]
