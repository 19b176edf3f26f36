"""Bank-transfer ingestion, warehousing and laundering detection on Spark."""

__version__ = "0.1.0"
