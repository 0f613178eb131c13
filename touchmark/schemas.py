"""Schemas of the source, planning and result tables. All columns are nullable."""

from __future__ import annotations

from collections.abc import Mapping

ID = "bigint"
FLAG = "int"
TEXT = "string"
TIME = "timestamp_ntz"
COUNT = "bigint"
AMOUNT = "decimal(25,2)"
TOTAL = "decimal(35,2)"

REACTION_FLAGS = [
    "agree_resp",
    "think_resp",
    "delay_resp",
    "sounded_resp",
    "decline_resp",
]

# Request columns whose names vary by feed; the product settings determine which are required.
FEED_COLUMNS = {
    "request_id": ID,
    "pills_request_id": ID,
    "depo_request_id": ID,
    "mrtg_request_id": ID,
    "customer_id": ID,
    "gold_customer_id": ID,
    "product_nm": TEXT,
    "product_name": TEXT,
    "product_type": TEXT,
    "depo_product": TEXT,
}

SOURCE_TABLES: dict[str, dict[str, str]] = {
    "contact_history": {
        "contact_id": ID,
        "channel_cd": TEXT,
        "contact_history_status_cd": TEXT,
        "contact_dttm": TIME,
        "ctrl_grp_flg": FLAG,
        "customer_id": ID,
        "delivery_status": TEXT,
        "participant_id": ID,
    },
    "contact_offers": {"contact_id": ID, "offer_id": ID, "campaign_cd": TEXT},
    "personal_offers": {"offer_id": ID, "participant_id": ID, "product_cd": TEXT},
    "customer_reactions": {
        "offer_id": ID,
        "gold_customer_id": ID,
        **dict.fromkeys(REACTION_FLAGS, FLAG),
    },
    "mobile_offers": {
        "gold_customer_id": ID,
        "creation_dt": TEXT,
        "offer_id": TEXT,
        "product_cd": TEXT,
        "campaign_cd": TEXT,
    },
    "product_requests": {
        "feed": TEXT,
        **FEED_COLUMNS,
        "request_dt": TIME,
        "issue_id": ID,
        "issue_dt": TIME,
        "start_dt": TIME,
        "issue_sum": "double",
    },
    "batch_contacts": {"customer_id": ID, "contact_dt": TIME, "crm_prod_nm": TEXT},
    "client_register": {"gold_customer_id": ID, "branch_entity_id": ID},
    "branch_dict": {"branch_id": ID, "branch_nm": TEXT},
    "product_dict": {"product_cd": TEXT, "product_name": TEXT},
    "campaigns": {"campaign_cd": TEXT, "campaign_nm": TEXT},
    "campaign_dict": {"campaign_nm": TEXT, "product_cd": TEXT, "crm_prod_nm": TEXT},
}

# Booked channel capacity and channel costs. The report does not read these tables.
PLANNING_TABLES: dict[str, dict[str, str]] = {
    "channel_capacities": {
        "booking_id": ID,
        "channel_cd": TEXT,
        "wave_dttm": TIME,
        "slot_cnt": COUNT,
    },
    "channel_costs": {"channel_cd": TEXT, "cost_cents": COUNT, "valid_from": TIME},
}
INPUT_TABLES = SOURCE_TABLES | PLANNING_TABLES

# Result column types match the source types, except for parsed strings and amounts cast to decimal.
RESULT_TYPES = {
    **{
        column: dtype
        for schema in SOURCE_TABLES.values()
        for column, dtype in schema.items()
    },
    "offer_id": ID,
    "creation_dt": TIME,
    "issue_sum": AMOUNT,
    "client_id_in_response_table": ID,
    "is_control": "boolean",
    "is_failed": "boolean",
    "window_start": TIME,
    "window_end": TIME,
    "cnt_batch_contacts_after": COUNT,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def result_schema(*columns: str, **extra_columns: str) -> str:
    """Build a DDL schema from ``columns`` in ``RESULT_TYPES``, followed by explicitly typed ``extra_columns``."""
    return to_ddl(
        {**{column: RESULT_TYPES[column] for column in columns}, **extra_columns}
    )
