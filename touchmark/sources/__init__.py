"""Read source tables and write result tables."""
