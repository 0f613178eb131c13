"""Build touches: contacts eligible for response attribution, one per product, campaign and offer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.config import Settings
from touchmark.functions.days import truncate_to_day, start_of_day, response_window_days
from touchmark.functions.measures import is_control, is_failed
from touchmark.operators.communications import filter_channels, filter_registered
from touchmark.operators.joins import skew_safe_join

# A journey is one customer's activity for one product. This is the join key for touches, requests and follow-ups.
JOURNEY_KEY = ["customer_id", "crm_prod_nm"]
TOUCH_KEY = [
    "crm_prod_nm",
    "channel_cd",
    "campaign_nm",
    "customer_id",
    "contact_id",
    "offer_id",
    "contact_dttm",
]
TOUCH_FLAGS = ["is_control", "is_failed"]
TOUCH_COLUMNS = [*TOUCH_KEY, *TOUCH_FLAGS, "window_start", "window_end"]


def with_response_window(
    contacts: DataFrame, window_days: Mapping[str, int]
) -> DataFrame:
    """Add ``window_start`` (the start of the contact's day) and the exclusive ``window_end``.

    Windows span whole calendar days, so a one-day window for a contact at 23:59 closes a minute later.
    """
    contact_date = truncate_to_day("contact_dttm")
    end_date = F.date_add(contact_date, response_window_days(window_days))
    return contacts.withColumns(
        {
            "window_start": start_of_day(contact_date),
            "window_end": start_of_day(end_date),
        }
    )


def offers_with_product_codes(
    contact_offers: DataFrame,
    personal_offers: DataFrame,
    how: str = "inner",
    *,
    gather: bool = False,
) -> DataFrame:
    """Join each contact offer to its distinct ``product_cd`` values from ``personal_offers``.

    ``gather`` repartitions by the join key, so deduplication and the join share one shuffle.
    Use it when the key is not skewed.
    """
    offers = contact_offers.select("contact_id", "offer_id", "campaign_cd")
    product_codes = personal_offers.select("offer_id", "product_cd")
    if gather:
        return offers.join(
            product_codes.repartition("offer_id").distinct(), "offer_id", how
        )
    return skew_safe_join(offers, product_codes.distinct(), ["offer_id"], how)


def find_touches(
    contacts: DataFrame,
    register: DataFrame,
    product_offers: DataFrame,
    settings: Settings,
    *,
    gather: bool = False,
) -> DataFrame:
    """Return the touches for registered customers on the reported channels.

    ``product_offers`` must be unique on ``contact_id``, ``offer_id``, ``campaign_nm`` and ``crm_prod_nm``.
    Inputs are deduplicated before each join rather than after it, so duplicates cannot cause fan-out.
    ``gather`` works as in ``offers_with_product_codes``; when set, offers already partitioned by
    ``contact_id`` are not reshuffled.
    """
    contact_key = ["contact_id", "customer_id", "channel_cd", "contact_dttm"]
    flags = is_control().alias("is_control"), is_failed().alias("is_failed")
    reported_contacts = filter_channels(contacts, settings.channels).select(
        *contact_key, *flags
    )
    distinct_contacts = (
        (
            filter_registered(reported_contacts, register).repartition("contact_id")
            if gather
            else reported_contacts
        )
        .groupBy(contact_key)
        .agg(*(F.bool_or(flag).alias(flag) for flag in TOUCH_FLAGS))
    )
    if gather:
        touches = distinct_contacts.join(product_offers, "contact_id")
    else:
        touches = skew_safe_join(
            filter_registered(distinct_contacts, register),
            product_offers,
            ["contact_id"],
            "inner",
        )
    return with_response_window(touches, settings.window_days).select(TOUCH_COLUMNS)


def filter_delivered(touches: DataFrame) -> DataFrame:
    """Keep delivered touches, excluding control-group and failed ones."""
    return touches.filter("NOT is_control AND NOT is_failed")


def product_contacts(communications: DataFrame, settings: Settings) -> DataFrame:
    """Return the touch keys of communications labelled with a configured product, keeping duplicates."""
    return communications.filter(
        F.col("crm_prod_nm").isin(settings.product_names)
    ).select(TOUCH_KEY)


def touches_with_counts(communications: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct touches in ``communications``, without flags; ``copies`` is the source row count."""
    touches = (
        product_contacts(communications, settings)
        .groupBy(TOUCH_KEY)
        .agg(F.count("*").alias("copies"))
    )
    return with_response_window(touches, settings.window_days)


def merge_touches(touches: DataFrame, *further_flags: str) -> DataFrame:
    """Deduplicate touches, setting each flag if it is true in any duplicate."""
    flags = (F.bool_or(flag).alias(flag) for flag in [*TOUCH_FLAGS, *further_flags])
    return touches.groupBy(*TOUCH_KEY, "window_start", "window_end").agg(*flags)
