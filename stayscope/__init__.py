"""Customer-churn analytics on Apache Spark: from raw subscriber records to retention decisions."""

__version__ = "0.1.0"
