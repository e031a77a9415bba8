"""Relational feature engineering and credit default scoring on Apache Spark."""

__version__ = "0.1.0"
