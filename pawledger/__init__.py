"""Spark jobs that build a data warehouse and reports from animal intake and outcome feeds."""

__version__ = "0.1.0"
