"""Conversion paths: the sequences of contacts that precede requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.days import hours_interval
from touchmark.functions.measures import greatest_of, sum_amounts
from touchmark.operators.joins import skew_safe_join, union_by_name
from touchmark.operators.timeline import max_before
from touchmark.operators.touches import JOURNEY_KEY
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin

BATCH_STEP = "batch"

# Sentinel step name for requests. It sorts first, so a request precedes other steps with the same timestamp.
_REQUEST_STEP = ""


def channel_paths_to_request(
    spark: SparkSession, source: Source, length: int = 3, days: int = 30
) -> DataFrame:
    """Count requests by their last ``length`` channels or batch follow-ups within a lookback window of ``days``.

    Consecutive steps of the same type are collapsed, and paths are ordered oldest first, e.g.
    ``telepathy>batch>telegramm``. To avoid collecting a customer's steps in one task, each step points
    to the latest earlier step of a different type, and paths are built by iteratively joining on these pointers.
    """
    mart = Mart.of(spark, source)
    requests = mart.current_requests.select(
        *JOURNEY_KEY,
        "request_dt",
        "issue_sum",
        F.col("request_dt").alias("time"),
        F.lit(_REQUEST_STEP).alias("name"),
    )
    steps = union_by_name(
        mart.touches.select(
            *JOURNEY_KEY,
            F.col("contact_dttm").alias("time"),
            F.col("channel_cd").alias("name"),
        ),
        mart.batches.select(
            *JOURNEY_KEY,
            F.col("contact_dt").alias("time"),
            F.lit(BATCH_STEP).alias("name"),
        ),
        requests.select(*JOURNEY_KEY, "time", "name"),
    )
    predecessors = pin(
        _with_previous_step(
            steps.dropna().distinct(), [*mart.settings.channels, BATCH_STEP]
        )
    )

    in_lookback = F.col("time") >= F.col("request_dt") - hours_interval(24 * days)
    request_paths = requests.withColumn("path", F.array().cast("array<string>"))
    for _ in range(length):
        request_paths = (
            skew_safe_join(request_paths, predecessors, [*JOURNEY_KEY, "time", "name"])
            .select(*JOURNEY_KEY, "request_dt", "issue_sum", "path", "previous.*")
            .withColumn(
                "path", F.array_prepend("path", F.when(in_lookback, F.col("name")))
            )
        )
    path = F.coalesce(F.nullif(F.array_join("path", ">"), F.lit("")), F.lit("none"))
    return request_paths.groupBy("crm_prod_nm", path.alias("path")).agg(
        F.count("*").alias("request_cnt"), sum_amounts().alias("issue_sum")
    )


def _with_previous_step(steps: DataFrame, step_names: Sequence[str]) -> DataFrame:
    """Add ``previous``, the time and name of the latest earlier step with a different name. Drop rows without one."""
    step_cols = {f"kind_{index}": name for index, name in enumerate(step_names)}
    step_times = {
        column: F.when(F.col("name") == name, F.col("time"))
        for column, name in step_cols.items()
    }
    timeline = max_before(
        steps.withColumns(step_times), JOURNEY_KEY, ["time", "name"], *step_cols
    )
    previous_step = greatest_of(
        F.when(
            F.isnotnull(f"{column}_before") & (F.col("name") != name),
            F.struct(
                F.col(f"{column}_before").alias("time"), F.lit(name).alias("name")
            ),
        )
        for column, name in step_cols.items()
    )
    return timeline.select(
        *JOURNEY_KEY, "time", "name", previous_step.alias("previous")
    ).dropna(subset="previous")
