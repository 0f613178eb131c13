"""Data quality checks on source tables and attribution results, used to assess report reliability."""
