"""Spark jobs that curate a card acquirer's raw tables into clean staging tables."""

__version__ = "0.1.0"
