"""Expose the report's intermediate relations for standalone use. Results are returned, not written to storage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchmark.config import TARIFF_FILTERS, Settings
from touchmark.operators import communications as enrich
from touchmark.operators.mobile import parse_export
from touchmark.operators.requests import to_published
from touchmark.plans.mart import Mart, Source


def normalize_requests(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Normalize all request feeds to a common schema and label each row with its product.

    ``settings`` defines each product's feed, column mapping and tariff filters.
    """
    return to_published(Mart.of(spark, source, settings).requests)


def filter_requests_by_tariff(
    spark: SparkSession, source: Source, filters: Mapping[str, str] = TARIFF_FILTERS
) -> DataFrame:
    """Return normalized requests, limiting each product in ``filters`` to tariffs containing the given substring."""
    mart = Mart.of(spark, source)
    return normalize_requests(spark, mart, mart.settings.with_tariff_filters(filters))


def parse_mobile_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse timestamps and offer ids in the mobile app export. Malformed values are set to null and flagged."""
    return parse_export(Mart.of(spark, source).table("mobile_offers"))


def contacted_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the personal offers included in a reported contact."""
    mart = Mart.of(spark, source)
    return enrich.contacted_offers(
        *mart.tables("personal_offers", "contact_offers"), mart.reported_contacts
    )


def product_touches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contacts eligible for attribution for each product, with their channel's response window."""
    return Mart.of(spark, source).touches


def last_touch_winners(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each request to the latest contact whose window contains it. Use this result for accurate totals."""
    return Mart.of(spark, source).winners
