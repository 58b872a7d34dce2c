"""Next-day air-quality risk forecasting on Spark, from raw station reports to ranked classifiers."""

__version__ = "0.1.0"
