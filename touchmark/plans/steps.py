"""Run the report up to a given step to debug where rows are added, duplicated or dropped.

Each function returns the intermediate result after its step. Functions are listed in pipeline order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.config import TARIFF_FILTERS
from touchmark.functions.casts import cast_columns
from touchmark.operators import attribution, mobile, report, touches
from touchmark.operators import communications as enrich
from touchmark.operators.dictionary import classify
from touchmark.operators.windows import covering_pairs
from touchmark.plans import report as jobs
from touchmark.plans.mart import Mart, Source
from touchmark.plans.relations import filter_requests_by_tariff, normalize_requests
from touchmark.plans.stages import Stage
from touchmark.schemas import ID, SOURCE_TABLES, TIME
from touchmark.scratch import pin
from touchmark.sources.store import open_store

# Sources


def scan_table(
    spark: SparkSession, source: Source, name: str = "contact_history"
) -> DataFrame:
    """Read a source table's expected columns, with the same validation and casts that the jobs apply."""
    return Mart.of(spark, source).table(name).select(*SOURCE_TABLES[name])


def normalize_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mobile export after the lenient casts applied to any source column with an unexpected type."""
    return cast_columns(
        scan_table(spark, source, "mobile_offers"),
        {"creation_dt": TIME, "offer_id": ID},
    )


def scan_batch_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the batch follow-ups for the configured products."""
    return Mart.of(spark, source).batches


def split_requests_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests for products that share a feed and are distinguished by tariff name."""
    mart = Mart.of(spark, source)
    product_names = [
        product.name
        for product in mart.settings.products
        if product.only_tariffs or product.except_tariffs
    ]
    return normalize_requests(spark, mart).filter(
        F.col("crm_prod_nm").isin(product_names)
    )


def filter_requests_like(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests that pass the optional tariff filters, for products that have a filter."""
    return filter_requests_by_tariff(spark, source).filter(
        F.col("crm_prod_nm").isin(*TARIFF_FILTERS)
    )


def union_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests for all products, tagging each row with its product in a single scan."""
    return normalize_requests(spark, source)


# Outbound contacts


def filter_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Filter contacts to the configured channels."""
    mart = Mart.of(spark, source)
    return enrich.filter_channels(mart.table("contact_history"), mart.settings.channels)


def join_registered_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Join contacts to the client register, keeping registered customers and adding their home branch."""
    mart = Mart.of(spark, source)
    return enrich.join_register(
        filter_channels(spark, mart), mart.table("client_register")
    )


def attach_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Add the branch ID and name to each contact."""
    mart = Mart.of(spark, source)
    return enrich.attach_branch(
        join_registered_clients(spark, mart), mart.table("branch_dict")
    )


def attach_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Join contacts to their offers."""
    mart = Mart.of(spark, source)
    return enrich.attach_offers(
        attach_branch(spark, mart), mart.table("contact_offers")
    )


def attach_reactions(spark: SparkSession, source: Source) -> DataFrame:
    """Join offers to their customer reactions."""
    mart = Mart.of(spark, source)
    return enrich.attach_reactions(
        attach_offers(spark, mart), mart.table("customer_reactions")
    )


def attach_offer_product(spark: SparkSession, source: Source) -> DataFrame:
    """Add the product code to each offer."""
    mart = Mart.of(spark, source)
    return enrich.attach_offer_product(
        attach_reactions(spark, mart), mart.table("personal_offers")
    )


def attach_product_name(spark: SparkSession, source: Source) -> DataFrame:
    """Add the product name to each offer."""
    mart = Mart.of(spark, source)
    return enrich.attach_product_name(
        attach_offer_product(spark, mart), mart.table("product_dict")
    )


def distinct_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated lookup table of campaign codes and names."""
    return enrich.distinct_campaigns(Mart.of(spark, source).table("campaigns"))


def attach_campaign_name(spark: SparkSession, source: Source) -> DataFrame:
    """Add the campaign name to each offer."""
    mart = Mart.of(spark, source)
    return enrich.attach_campaign_name(
        attach_product_name(spark, mart), mart.table("campaigns")
    )


def distinct_campaign_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (campaign name, product code) pairs that need a label."""
    return Mart.of(spark, source).campaign_pairs


def classify_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Label each offer with a product using the naming rules."""
    mart = Mart.of(spark, source)
    return classify(attach_campaign_name(spark, mart), mart.settings.naming_rules)


def distinct_campaign_dict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated lookup table of manually maintained labels."""
    return enrich.distinct_labels(Mart.of(spark, source).table("campaign_dict"))


def attach_crm_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outbound communications: offers with product labels from the manually maintained dictionary."""
    return Mart.of(spark, source).outbound_communications


# Mobile offers


def filter_mobile_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Drop marker rows from the mobile export."""
    mart = Mart.of(spark, source)
    return mobile.drop_markers(
        scan_table(spark, mart, "mobile_offers"), mart.settings.mobile_markers
    )


def distinct_mobile_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parsed and deduplicated mobile offers."""
    return Mart.of(spark, source).mobile_offers


def attach_mobile_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Add the customer's branch to each mobile offer."""
    mart = Mart.of(spark, source)
    return mobile.attach_mobile_branch(
        mart.mobile_offers, *mart.tables("client_register", "branch_dict")
    )


def mobile_contact_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return mobile offers with contact IDs derived from their row position."""
    return Mart.of(spark, source).mobile_communications.select(
        "contact_id", *mobile.CONTACT_ORDER
    )


def conform_mobile_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Conform mobile offers to the communications schema."""
    return Mart.of(spark, source).mobile_communications


def union_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Union the outbound and mobile communications."""
    mart = Mart.of(spark, source)
    return mart.outbound_communications.unionByName(mart.mobile_communications)


# Attribution


def product_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Filter communications to the configured products, keeping duplicates."""
    mart = Mart.of(spark, source)
    return touches.product_contacts(mart.outbound_communications, mart.settings)


def response_window_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Add the response window to each communication for a configured product."""
    mart = Mart.of(spark, source)
    return touches.with_response_window(
        product_contacts(spark, mart), mart.settings.window_days
    )


def match_response_window(spark: SparkSession, source: Source) -> DataFrame:
    """Join request rows to candidate touches: the latest per channel and day whose window covers the request.

    ``touch_cnt`` counts the touches for that channel and day, so it sums to the total number of matching pairs.
    """
    mart = Mart.of(spark, source).pin("touches")
    pairs = covering_pairs(
        attribution.latest_daily_touches_with_counts(mart.touches), mart.requests
    )
    return pairs.select(*attribution.WINNER_COLUMNS, "touch_cnt")


def attach_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return touches with their attributed requests and duplicate count (``copies``)."""
    mart = Mart.of(spark, source)
    touches_df = pin(
        touches.touches_with_counts(mart.outbound_communications, mart.settings)
    )
    return attribution.attribute_requests_to_touches(touches_df, mart.requests)


def match_batch_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return touches and their requests with the number of batch contacts between the two."""
    mart = Mart.of(spark, source)
    touches_df = pin(
        touches.touches_with_counts(mart.outbound_communications, mart.settings)
    )
    return attribution.count_follow_ups(touches_df, mart.requests, mart.batches)


def count_batch_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the responses, with follow-ups counted for every occurrence of a duplicated touch."""
    mart = Mart.of(spark, source)
    return jobs.build_outbound_responses(mart)


def rollup_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate response measures by contact, offer and customer."""
    return report.rollup_responses(count_batch_contacts(spark, source))


def attach_response_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Build the report by joining communications to their measures, without overwriting any existing table."""
    mart = Mart.of(spark, source)
    communications = jobs.build_communications(spark, mart)
    responses = jobs.build_responses_from_stored(communications, mart)
    return report.attach_measures(
        communications,
        responses,
        touches.product_contacts(communications, mart.settings),
    )


# Output


def materialize_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write only the outbound communications and read them back."""
    return jobs.build_communications(spark, source, output, include_mobile=False)


def append_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the outbound communications, append the mobile communications, and return the full table."""
    mart = Mart.of(spark, source)
    store = open_store(spark, output)
    outbound_df = materialize_table(spark, mart, store.root)
    jobs.append_mobile_contacts(spark, mart, store.root)
    return store.read(Stage.COMMUNICATIONS.table, outbound_df.schema)


def write_responses(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the outbound communications and their responses, and return the responses."""
    mart = Mart.of(spark, source)
    store = open_store(spark, output)
    return jobs.store_responses(
        jobs.build_responses_from_stored(
            materialize_table(spark, mart, store.root), mart
        ),
        store,
    )
