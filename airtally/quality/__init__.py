"""Data quality checks, and audits of the provider's files and the manually maintained dictionaries."""
