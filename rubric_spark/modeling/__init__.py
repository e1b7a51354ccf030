"""Scoring models, model training on Spark, and model diagnostics."""
