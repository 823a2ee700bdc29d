"""Monthly loan-default modelling on Spark: ingestion, training, scoring and monitoring."""

__version__ = "0.1.0"
