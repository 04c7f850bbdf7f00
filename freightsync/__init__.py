"""Incremental replication of operational freight-forwarding tables on Spark.

Each load finds rows after its high-water mark, enriches and cleans them, keeps
the latest row per business key, pulls in the matching line items and appends
the batch to an analytics replica so that a failed run can be retried safely.
"""

__version__ = "0.1.0"
