"""Normalize the request feeds to a common schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.config import Product
from touchmark.errors import SourceError
from touchmark.functions.casts import cast_columns, to_amount
from touchmark.operators.ordering import top_row_per_key, descending_nulls_last
from touchmark.schemas import RESULT_TYPES

REQUEST_KEY = ["request_id", "crm_prod_nm"]
REQUEST_COLUMNS = [
    "crm_prod_nm",
    "product_nm",
    "customer_id",
    "request_id",
    "request_dt",
    "issue_id",
    "issue_dt",
    "start_dt",
    "issue_sum",
]

# Column name for the requesting customer in published tables, to distinguish it from the contacted customer.
APPLICANT = "client_id_in_response_table"
PUBLISHED_COLUMNS = [
    APPLICANT if column == "customer_id" else column for column in REQUEST_COLUMNS
]

# Sort columns for selecting the current row of a request (descending, nulls last).
_RECENCY_COLUMNS = [
    "issue_dt",
    "issue_id",
    "request_dt",
    "customer_id",
    "product_nm",
    "start_dt",
    "issue_sum",
]


def is_product_request(product: Product) -> Column:
    """Build a predicate that matches requests for ``product`` in the unioned feeds."""
    tariff = F.upper(product.tariff_column)
    predicate = F.col("feed") == product.feed
    if product.only_tariffs:
        predicate &= tariff.isin([name.upper() for name in product.only_tariffs])
    if product.except_tariffs:
        predicate &= ~tariff.isin([name.upper() for name in product.except_tariffs])
    if product.tariff_filter is not None:
        predicate &= tariff.contains(product.tariff_filter.upper())
    return predicate


def mapped_columns(products: Sequence[Product]) -> dict[str, str]:
    """Return the target type of each source column in the products' column mappings."""
    return {
        source: RESULT_TYPES[target]
        for product in products
        for target, source in product.mapping.items()
    }


def require_mapped_columns(feeds: DataFrame, products: Sequence[Product]) -> None:
    """Raise ``SourceError`` if a column in a product's mapping is missing from the feeds."""
    feed_columns = {column.lower() for column in feeds.columns}
    for product in products:
        for column in product.mapping.values():
            if column not in feed_columns:
                raise SourceError(
                    f"Source table product_requests is missing column {column} for {product.name}"
                )


def normalize(feeds: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Map the products' requests to the common schema in a single scan of the unioned feeds, keeping duplicates."""
    require_mapped_columns(feeds, products)
    mappings = {product.feed: product.mapping for product in products}
    typed_feeds = cast_columns(feeds, mapped_columns(products))
    in_feed = {feed: F.col("feed") == feed for feed in mappings}
    columns = {
        target: F.coalesce(
            *(
                F.when(in_feed[feed], F.col(mapping[target]))
                for feed, mapping in mappings.items()
            )
        )
        for target in products[0].mapping
    }
    label = F.coalesce(
        *(F.when(is_product_request(product), product.name) for product in products)
    )
    return (
        typed_feeds.filter(F.col("feed").isin(*mappings))
        .withColumns(
            {**columns, "crm_prod_nm": label, "issue_sum": to_amount("issue_sum")}
        )
        .filter("crm_prod_nm IS NOT NULL")
        .select(REQUEST_COLUMNS)
    )


def current_requests(requests: DataFrame) -> DataFrame:
    """Return the latest row for each request with a non-null id, so a later issue supersedes an earlier one."""
    return top_row_per_key(
        requests.dropna(subset="request_id"),
        REQUEST_KEY,
        descending_nulls_last(*_RECENCY_COLUMNS),
    )


def to_published(requests: DataFrame) -> DataFrame:
    """Rename ``customer_id`` to the column name used in the published tables."""
    return requests.withColumnRenamed("customer_id", APPLICANT)


def from_published(requests: DataFrame) -> DataFrame:
    """Rename the published applicant column back to ``customer_id``, as the operators expect."""
    return requests.withColumnRenamed(APPLICANT, "customer_id")
