"""Retail order, inventory and reporting jobs for Apache Spark."""

__version__ = "0.1.0"
