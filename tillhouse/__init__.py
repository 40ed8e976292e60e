"""A retail warehouse on Spark: from CSV files through bronze and a star schema to reports."""

__version__ = "0.1.0"
