"""Approximate metrics with error bounds, computed with sketches and resampling."""
