"""Spark ML models. Training examples with identical features are aggregated into one weighted row before fitting."""
