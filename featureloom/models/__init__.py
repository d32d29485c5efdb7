"""Spark ML models that train on feature store tables and produce new features."""
