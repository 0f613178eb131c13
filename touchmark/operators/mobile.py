"""Convert the mobile app's offer export into communications on a dedicated channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.config import MOBILE_CHANNEL, NO_PRODUCT
from touchmark.functions.casts import parse_id, parse_time
from touchmark.operators.communications import (
    COMMUNICATION_COLUMNS,
    attach_branch,
    join_register,
)
from touchmark.operators.ordering import number_rows, ascending_nulls_last
from touchmark.schemas import REACTION_FLAGS

OFFER_COLUMNS = [
    "gold_customer_id",
    "creation_dt",
    "offer_id",
    "product_cd",
    "campaign_cd",
]

# Sort order for assigning mobile contact ids. It covers every column, so the ids are deterministic.
CONTACT_ORDER = [
    "customer_id",
    "contact_dttm",
    "offer_id",
    "product_cd",
    "campaign_cd",
    "branch_id",
    "branch_nm",
]


def parse_export(export: DataFrame) -> DataFrame:
    """Parse the timestamp and offer id strings; ``bad_time`` and ``bad_offer_id`` flag malformed values."""
    parsed = export.withColumns(
        {"_time": parse_time("creation_dt"), "_id": parse_id("offer_id")}
    )
    return parsed.select(
        "gold_customer_id",
        F.col("_time").alias("creation_dt"),
        F.col("_id").alias("offer_id"),
        "product_cd",
        "campaign_cd",
        (F.isnotnull("creation_dt") & F.isnull("_time")).alias("bad_time"),
        (F.isnotnull("offer_id") & F.isnull("_id")).alias("bad_offer_id"),
    )


def drop_markers(export: DataFrame, marker_codes: Sequence[str]) -> DataFrame:
    """Drop non-offer rows: those whose product code is null or one of ``marker_codes``."""
    product_code = F.col("product_cd")
    return export.filter(product_code.isNotNull() & ~product_code.isin(*marker_codes))


def distinct_offers(export: DataFrame, marker_codes: Sequence[str]) -> DataFrame:
    """Deduplicate the exported offers after parsing, so timestamp and id formatting differences are ignored."""
    return (
        parse_export(drop_markers(export, marker_codes))
        .select(OFFER_COLUMNS)
        .distinct()
    )


def attach_mobile_branch(
    offers: DataFrame, register: DataFrame, branches: DataFrame
) -> DataFrame:
    """Rename columns to the contact schema and add the branch. Keep unregistered customers, as the app reaches them."""
    contacts = offers.withColumnsRenamed(
        {"gold_customer_id": "customer_id", "creation_dt": "contact_dttm"}
    )
    return attach_branch(
        join_register(contacts, register, keep_unregistered=True), branches
    )


def assign_contact_ids(
    df: DataFrame, order_by: Sequence[str], id_offset: int
) -> DataFrame:
    """Add a consecutive ``contact_id`` starting at ``id_offset + 1``, sorted by ``order_by`` with nulls last."""
    numbered = number_rows(df, ascending_nulls_last(*order_by), "contact_id")
    return numbered.withColumn("contact_id", F.col("contact_id") + id_offset)


def as_communications(contacts: DataFrame) -> DataFrame:
    """Conform mobile contacts to the communications schema.

    They are marked as sent and have no product label, so no request is attributed to them.
    """
    return contacts.withColumns(
        {
            "channel_cd": F.lit(MOBILE_CHANNEL),
            "contact_history_status_cd": F.lit("SENT"),
            "delivery_status": F.lit("SENT"),
            "ctrl_grp_flg": F.lit(0),
            "participant_id": F.lit(None).cast("bigint"),
            **dict.fromkeys(REACTION_FLAGS, F.lit(None).cast("int")),
            **dict.fromkeys(["product_name", "campaign_nm"], F.col("product_cd")),
            "crm_prod_nm": F.lit(NO_PRODUCT),
        }
    ).select(COMMUNICATION_COLUMNS)
