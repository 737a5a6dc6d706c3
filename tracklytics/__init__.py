"""Job-ad tracking analytics on Spark: topic ingestion, event storage, hourly facts and reports."""

__version__ = "0.1.0"
