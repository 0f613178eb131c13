"""Prediction and planning models trained on historical data.

Spark aggregates the history into counts and sums, a model is fitted to the aggregates, and Spark
applies it to the rows. All models are deterministic, and none samples its input.
"""

# Default train/holdout cutoff: models train on data before this date and score data on or after it.
HOLDOUT_START = "2024-05-20"
