"""Reconcile a monitoring provider's overlapping audit files of TV and radio spots into a single table."""

__version__ = "0.1.0"
