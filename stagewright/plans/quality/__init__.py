"""Data-quality jobs that span many tables."""
