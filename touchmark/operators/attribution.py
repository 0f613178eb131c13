"""Last-touch attribution: attribute each request to one touch, and join the results back to all touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.config import MOBILE_CHANNEL
from touchmark.operators.joins import (
    attach,
    build_bloom_filter,
    skew_safe_join,
    union_by_name,
)
from touchmark.operators.ordering import (
    top_row_per_key,
    descending_nulls_last,
    ascending_nulls_last,
)
from touchmark.operators.requests import APPLICANT, REQUEST_KEY, to_published
from touchmark.operators.timeline import count_between
from touchmark.operators.touches import JOURNEY_KEY, TOUCH_FLAGS
from touchmark.operators.windows import covering_pairs, prefilter_by_requests
from touchmark.scratch import pin

_TOUCH_DAY_KEY = [*JOURNEY_KEY, "channel_cd", "window_start"]
_ISSUE_COLUMNS = ["issue_id", "issue_dt", "start_dt", "issue_sum"]
_ATTRIBUTED_COLUMNS = [
    APPLICANT,
    "product_nm",
    "request_id",
    "request_dt",
    *_ISSUE_COLUMNS,
]

WINNER_COLUMNS = [
    "crm_prod_nm",
    "request_id",
    "customer_id",
    "channel_cd",
    "campaign_nm",
    "contact_id",
    "offer_id",
    "contact_dttm",
    *TOUCH_FLAGS,
    "product_nm",
    "request_dt",
    *_ISSUE_COLUMNS,
]
RESPONSE_COLUMNS = [
    "channel_cd",
    "campaign_nm",
    "customer_id",
    "contact_id",
    "offer_id",
    "contact_dttm",
    *_ATTRIBUTED_COLUMNS,
    "cnt_batch_contacts_after",
    "crm_prod_nm",
]


def last_touch_order() -> list[Column]:
    """Return the sort order for ranking touches: contact time, contact id, then offer id, all descending."""
    return descending_nulls_last("contact_dttm", "contact_id", "offer_id")


def daily_leaders(touches: DataFrame) -> DataFrame:
    """Return the latest touch per product, customer, channel and day.

    Only these can receive attribution: the others share the same window and always rank lower.
    """
    order_by = [*last_touch_order(), *ascending_nulls_last("campaign_nm")]
    return top_row_per_key(
        touches.dropna(subset="window_end"), _TOUCH_DAY_KEY, order_by
    )


def latest_daily_touches_with_counts(touches: DataFrame) -> DataFrame:
    """Return the latest daily touches with ``touch_cnt``, the total number of touches in each daily group."""
    counts = touches.groupBy(_TOUCH_DAY_KEY).agg(F.count("*").alias("touch_cnt"))
    return skew_safe_join(daily_leaders(touches), counts, _TOUCH_DAY_KEY, "inner")


def candidate_pairs(touches: DataFrame, requests: DataFrame) -> DataFrame:
    """Pair each request row with the latest daily touches that cover it, at most one per channel and window day."""
    return covering_pairs(daily_leaders(touches), requests)


def select_last_touch(pairs: DataFrame, *extra_tiebreakers: Column) -> DataFrame:
    """Keep the pair with the latest touch for each product and request id.

    Rows that share an id count as one request, as do all null ids within a product. Ties are broken
    on the request's own columns, so the result does not depend on input order.
    """
    tiebreakers = ascending_nulls_last(
        "product_nm",
        "customer_id",
        "request_dt",
        *_ISSUE_COLUMNS,
        "campaign_nm",
        "channel_cd",
    )
    return top_row_per_key(
        pairs.drop("window_start", "window_end"),
        REQUEST_KEY,
        [*last_touch_order(), *tiebreakers, *extra_tiebreakers],
    )


def last_touch(touches: DataFrame, requests: DataFrame) -> DataFrame:
    """Attribute each request to the latest touch whose attribution window covers it.

    This is not an as-of join. A contact made later on the day of the request is eligible, and an
    older window that is still open takes precedence over a newer one that has closed.
    """
    return select_last_touch(candidate_pairs(touches, requests))


def attach_winners(touches: DataFrame, winners: DataFrame) -> DataFrame:
    """Left join each touch to the requests attributed to its contact and offer.

    One touch of a high-volume customer can receive all their requests for a day; ``attach`` handles that skew.
    Most touches have no attributed request and are not shuffled. Both inputs should be pinned.
    """
    join_keys = ["contact_id", "offer_id", "crm_prod_nm"]
    attributed = to_published(winners).select(*join_keys, *_ATTRIBUTED_COLUMNS)
    return attach(touches, attributed, join_keys, sparse=True)


def attach_winners_with_mobile(touches: DataFrame, winners: DataFrame) -> DataFrame:
    """Like ``attach_winners``, but also match mobile touches, which may lack an offer id, on contact and customer."""
    is_mobile = F.col("channel_cd") == MOBILE_CHANNEL
    mobile = touches.filter(is_mobile)
    attributed = to_published(winners)
    unmatched_dfs = []
    if bloom_filter := build_bloom_filter(winners.select("crm_prod_nm", "contact_id")):
        min_id, max_id = mobile.agg(F.min("contact_id"), F.max("contact_id")).first()
        attributed = attributed.filter(
            F.col("contact_id").between(F.lit(min_id), F.lit(max_id))
        )
        mobile, unmatched_dfs = bloom_filter(mobile, "left_semi"), [
            bloom_filter(mobile, "left_anti")
        ]
    mobile = mobile.alias("touch")
    attributed = attributed.alias("won")
    join_condition = F.expr(
        "touch.crm_prod_nm = won.crm_prod_nm AND touch.contact_id = won.contact_id"
        f" AND (touch.offer_id = won.offer_id OR touch.customer_id = won.{APPLICANT})"
    )
    return union_by_name(
        attach_winners(touches.filter(~is_mobile), winners),
        mobile.join(attributed, join_condition).select("touch.*", *_ATTRIBUTED_COLUMNS),
        mobile.join(
            attributed.select(
                "crm_prod_nm", "contact_id", "offer_id", APPLICANT
            ).distinct(),
            join_condition,
            "left_anti",
        ),
        *unmatched_dfs,
    )


def attribute_requests_to_touches(
    touches: DataFrame, requests: DataFrame, with_mobile: bool = False
) -> DataFrame:
    """Return every touch with the requests attributed to its contact and offer. ``touches`` should be pinned."""
    return _prepare_attribution(touches, requests, with_mobile)(touches)


def count_follow_ups(
    touches: DataFrame,
    requests: DataFrame,
    batch_contacts: DataFrame,
    with_mobile: bool = False,
) -> DataFrame:
    """Return the rows of ``attribute_requests_to_touches`` with a ``follow_ups`` count.

    Follow-ups are the batch contacts strictly between the contact and the request. Without a request,
    every later batch contact for the product and customer counts. Attribution is computed once, and
    the touches of high-volume customers are split off before the results are joined to them.
    """
    events = batch_contacts.withColumnRenamed("contact_dt", "time")
    apply_attribution = _prepare_attribution(touches, requests, with_mobile)
    return count_between(
        touches,
        events,
        JOURNEY_KEY,
        "contact_dttm",
        "request_dt",
        "follow_ups",
        derive=apply_attribution,
    )


def responses(
    touches: DataFrame,
    requests: DataFrame,
    batch_contacts: DataFrame,
    with_mobile: bool = False,
) -> DataFrame:
    """Build the responses table. Follow-ups count once for each of the touch's source communication rows."""
    with_follow_ups = count_follow_ups(touches, requests, batch_contacts, with_mobile)
    return with_follow_ups.withColumn(
        "cnt_batch_contacts_after", F.expr("follow_ups * copies")
    ).select(RESPONSE_COLUMNS)


def _prepare_attribution(
    touches: DataFrame, requests: DataFrame, with_mobile: bool
) -> Callable[[DataFrame], DataFrame]:
    """Pin the attribution results for all touches, and return a transform that joins them to any subset of touches."""
    requests = pin(requests)
    candidates = prefilter_by_requests(touches.drop("copies"), requests)
    winners = pin(
        last_touch(candidates, requests).drop(
            "channel_cd", "campaign_nm", "contact_dttm"
        )
    )
    join_winners = attach_winners_with_mobile if with_mobile else attach_winners
    return lambda df: join_winners(df.drop("window_start", "window_end"), winners)
