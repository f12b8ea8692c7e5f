"""Spark ML models trained on features aggregated from the silver transactions."""
