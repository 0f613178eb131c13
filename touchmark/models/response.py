"""Propensity and uplift models: the probability of a request after a contact, and the contact's causal effect."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.errors import FitError
from touchmark.functions.days import timestamp_literal
from touchmark.models import HOLDOUT_START
from touchmark.models.habits import daily_habits, with_habits
from touchmark.operators.joins import build_dimension_grid, union_by_name
from touchmark.operators.touches import TOUCH_KEY
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin


class ResponseModel:
    """A logistic regression of ``responded`` on low-cardinality features.

    Touches with the same features and outcome are aggregated into one weighted cell, which leaves the fit
    unchanged. The cell count is bounded by the campaign list and feature cardinalities, regardless of
    touch volume. Cells are partitioned and sorted by value, so the fit does not depend on input order.
    """

    # L2 penalty: the precision of the Gaussian prior that shrinks the coefficients of rare values toward zero.
    PENALTY = 8.0
    CELLS_PER_TASK = 100_000
    # Training stops when the loss converges. Reaching this iteration limit raises FitError.
    MAX_STEPS = 5000

    def __init__(self, training: DataFrame, features: Mapping[str, Column]) -> None:
        self._features = dict(features)
        self._hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 14
        )
        counts = (
            training.withColumns(self._features).groupBy(*features, "responded").count()
        )
        # One pseudo-observation per class keeps the fit defined if the history is empty or has no responses.
        pseudo_counts = build_dimension_grid(
            training.sparkSession, responded=[False, True], count=[1]
        )
        cells = pin(union_by_name(counts, pseudo_counts))
        cell_cnt, touch_cnt = cells.agg(F.count("*"), F.sum("count")).first()
        cells = cells.repartition(
            ceil(cell_cnt / self.CELLS_PER_TASK), *features
        ).sortWithinPartitions(cells.columns)
        regression = LogisticRegression(
            weightCol="count",
            regParam=self.PENALTY / touch_cnt,
            standardization=False,
            maxIter=self.MAX_STEPS,
            rawPredictionCol="",
            predictionCol="",
        )
        self._fitted = regression.fit(
            self._hasher.transform(cells).withColumn(
                "label", F.col("responded").cast("int")
            )
        )
        if self._fitted.summary.totalIterations >= self.MAX_STEPS:
            raise FitError(
                f"The response model did not converge in {self.MAX_STEPS} steps"
            )

    def predict(self, touches: DataFrame, output_col: str) -> DataFrame:
        """Add the response probability as ``output_col``. Unseen feature values have no effect."""
        scored = self._fitted.transform(
            self._hasher.transform(touches.withColumns(self._features))
        )
        return scored.select(
            *touches.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
        )


def response_propensity_model(
    spark: SparkSession, source: Source, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Score each touch on or after ``holdout_start`` with the probability of a request in its window.

    The model is trained on touches whose windows had closed by then. Its features cover the product,
    campaign, channel, time of day, delivery status and the customer's request history.
    """
    training, holdout = _split_touches(Mart.of(spark, source), holdout_start)
    features = {
        **_features(sent=~F.col("is_control") & ~F.col("is_failed")),
        "delivery": F.concat_ws("/", "channel_cd", "is_control", "is_failed"),
    }
    return (
        ResponseModel(training, features)
        .predict(holdout, "score")
        .select(*TOUCH_KEY, "responded", "score")
    )


def contact_uplift_model(
    spark: SparkSession, source: Source, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Score each touch on or after ``holdout_start`` with the uplift in response probability from sending it.

    A single model (S-learner) is trained on sent and control touches, then scores every touch twice:
    as treated and as control. A failed delivery counts as sent, since failure cannot be known in advance.
    """
    training, holdout = _split_touches(Mart.of(spark, source), holdout_start)
    sent = F.col("sent")
    model = ResponseModel(
        training.withColumn("sent", ~F.col("is_control")), _features(sent)
    )
    treated_scores = model.predict(holdout.withColumn("sent", F.lit(True)), "if_sent")
    scores = model.predict(treated_scores.withColumn("sent", F.lit(False)), "if_held")
    return scores.select(
        *TOUCH_KEY,
        "is_control",
        "responded",
        (F.col("if_sent") - F.col("if_held")).alias("uplift"),
    )


def _split_touches(mart: Mart, holdout_start: str) -> tuple[DataFrame, DataFrame]:
    dated_touches = mart.pin("dated_touches").dated_touches
    touches = with_habits(
        dated_touches, pin(daily_habits(dated_touches, mart.requests))
    )
    cutoff = timestamp_literal(holdout_start)
    return touches.filter(F.col("window_end") <= cutoff), touches.filter(
        F.col("contact_dttm") >= cutoff
    )


def _features(sent: Column) -> dict[str, Column]:
    """Build the feature expressions. Campaign and time of day apply only to sent contacts."""
    return {
        "product": F.col("crm_prod_nm"),
        "channel": F.col("channel_cd"),
        # Rescale to the magnitude of the other features to speed up convergence.
        "own_level": F.col("own_habit") / 4 - 1,
        "other_level": F.col("other_habit") / 4 - 1,
        "own_step": F.concat_ws("/", sent, F.floor(F.col("own_habit") / 3)),
        "sent_on": F.when(sent, F.col("channel_cd")),
        "sent_for": F.when(sent, F.col("campaign_nm")),
        "sent_at": F.when(
            sent, F.concat_ws("/", "channel_cd", F.floor(F.hour("contact_dttm") / 4))
        ),
    }
