"""Aggregate responses per contact and offer, and join the measures to the communications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.operators.communications import DESCRIPTIVE_COLUMN_GROUPS
from touchmark.operators.joins import (
    dictionary_encode,
    has_key_skew,
    is_large,
    skew_safe_join,
    union_by_name,
)

REPORT_KEY = ["contact_id", "offer_id", "customer_id"]
MEASURES = [
    "request_cnt",
    "issue_cnt",
    "request_dt",
    "issue_dt",
    "issue_sum",
    "cnt_batch_contacts_after",
]


def rollup_responses(responses: DataFrame) -> DataFrame:
    """Aggregate the six measures by contact, offer and customer, across all products."""
    return responses.groupBy(REPORT_KEY).agg(
        F.count("request_id").alias("request_cnt"),
        F.count("issue_id").alias("issue_cnt"),
        F.min("request_dt").alias("request_dt"),
        F.min("issue_dt").alias("issue_dt"),
        F.sum("issue_sum").alias("issue_sum"),
        F.sum("cnt_batch_contacts_after").alias("cnt_batch_contacts_after"),
    )


def attach_measures(
    communications: DataFrame, responses: DataFrame, touches: DataFrame | None = None
) -> DataFrame:
    """Left-join the response measures to the communications on contact, offer and customer.

    Touches with no attributed requests have counts of 0, and non-touch rows have null measures. Duplicate
    communications duplicate their measures, so compute totals from the winners rather than from this result.

    Both inputs should be stored tables. If ``communications`` is large and not skewed, the join reuses the
    aggregation's partitioning, and rows with a null key or a contact id outside the responses' range skip the
    shuffle. If ``responses`` is not stored, pass the underlying stored ``touches`` to read the range from instead.
    """
    encoded, decode = dictionary_encode(communications, DESCRIPTIVE_COLUMN_GROUPS)
    measures = rollup_responses(responses)
    if is_large(communications) and not has_key_skew(communications.select(REPORT_KEY)):
        may_match = _may_match_touches(responses if touches is None else touches)
        joined = union_by_name(
            encoded.filter(may_match).join(measures, REPORT_KEY, "left"),
            encoded.filter(~may_match),
        )
    else:
        joined = skew_safe_join(encoded, measures, REPORT_KEY)
    return decode(joined).select(*communications.columns, *MEASURES)


def _may_match_touches(touches: DataFrame) -> Column:
    min_id, max_id = touches.agg(F.min("contact_id"), F.max("contact_id")).first()
    in_range = F.col("contact_id").between(F.lit(min_id), F.lit(max_id))
    return (in_range & F.isnotnull("offer_id") & F.isnotnull("customer_id")).eqNullSafe(
        True
    )
