"""Build communications by enriching outbound contacts with their branch, offer, reaction and campaign.

The source has no constraints, and these transforms enforce none: duplicate join keys fan out rows, null keys
never match and strings are compared exactly. Control-group and failed contacts are retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.operators.joins import attach, is_large_and_unskewed, skew_safe_join
from touchmark.schemas import REACTION_FLAGS

CONTACT_COLUMNS = [
    "channel_cd",
    "contact_history_status_cd",
    "contact_id",
    "ctrl_grp_flg",
    "customer_id",
    "delivery_status",
    "participant_id",
    "contact_dttm",
]
BRANCH_STAGE_COLUMNS = [*CONTACT_COLUMNS, "branch_id", "branch_nm"]
OFFER_STAGE_COLUMNS = [
    *BRANCH_STAGE_COLUMNS,
    "offer_id",
    "campaign_cd",
    *REACTION_FLAGS,
]
PRODUCT_STAGE_COLUMNS = [*OFFER_STAGE_COLUMNS, "product_cd", "product_name"]
COMMUNICATION_COLUMNS = [*PRODUCT_STAGE_COLUMNS, "campaign_nm", "crm_prod_nm"]

# Identifies a contact. Used to salt null join keys, so contacts without an offer spread evenly across tasks.
_CONTACT_KEY = ["contact_id", "customer_id", "contact_dttm"]
# Lookup key for product labels in the campaign dictionary.
CAMPAIGN_PRODUCT_KEY = ["campaign_nm", "product_cd"]
# Column groups whose cardinality stays low regardless of the number of communications.
DESCRIPTIVE_COLUMN_GROUPS = [
    [
        "channel_cd",
        "contact_history_status_cd",
        "ctrl_grp_flg",
        "delivery_status",
        *REACTION_FLAGS,
    ],
    ["branch_id", "branch_nm"],
    ["campaign_cd", "campaign_nm", "product_cd", "product_name", "crm_prod_nm"],
]


def filter_channels(contacts: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Filter contacts to the given reporting channels."""
    return contacts.filter(F.col("channel_cd").isin(*channels)).select(CONTACT_COLUMNS)


def registered_customers(register: DataFrame) -> DataFrame:
    """Return the distinct non-null ``customer_id`` values in the register."""
    return (
        register.select(F.col("gold_customer_id").alias("customer_id"))
        .dropna()
        .distinct()
    )


def filter_registered(contacts: DataFrame, register: DataFrame) -> DataFrame:
    """Filter contacts to registered customers. Duplicates in the register do not fan out rows."""
    return skew_safe_join(
        contacts, registered_customers(register), ["customer_id"], "left_semi"
    )


def join_register(
    contacts: DataFrame, register: DataFrame, keep_unregistered: bool = False
) -> DataFrame:
    """Add the customer's ``branch_entity_id``, producing one row per matching register row."""
    customer_branches = register.select(
        F.col("gold_customer_id").alias("customer_id"), "branch_entity_id"
    )
    return (
        attach(contacts, customer_branches, ["customer_id"])
        if keep_unregistered
        else contacts.join(customer_branches, "customer_id")
    )


def attach_branch(contacts: DataFrame, branches: DataFrame) -> DataFrame:
    """Replace ``branch_entity_id`` with ``branch_id`` and ``branch_nm``, both null for an unknown branch."""
    join_condition = F.col("branch_entity_id") == F.col("branch_id")
    return contacts.join(
        branches.select("branch_id", "branch_nm"), join_condition, "left"
    ).drop("branch_entity_id")


def attach_offers(contacts: DataFrame, contact_offers: DataFrame) -> DataFrame:
    """Add ``offer_id`` and ``campaign_cd``, producing one row per offer linked to the contact."""
    return attach(
        contacts,
        contact_offers.select("contact_id", "offer_id", "campaign_cd"),
        ["contact_id"],
        _CONTACT_KEY,
    )


def attach_coded_offers(
    contacts: DataFrame, contact_offers: DataFrame, personal_offers: DataFrame
) -> DataFrame:
    """Equivalent to ``attach_offers`` followed by ``attach_offer_product``, with one less shuffle of the contacts.

    The two narrow tables are joined first, unless an offer is heavily duplicated: that would also fan out
    the offers of contacts that are not in ``contacts``. Small tables are broadcast in either join order.
    """
    if not is_large_and_unskewed(personal_offers.select("offer_id")):
        return attach_offer_product(
            attach_offers(contacts, contact_offers), personal_offers
        )
    offer_links = contact_offers.select("contact_id", "offer_id", "campaign_cd")
    product_codes = personal_offers.select("offer_id", "product_cd")
    add_product_codes = partial(
        attach, table=product_codes, keys=["offer_id"], spread_by=["contact_id"]
    )
    return attach(
        contacts, offer_links, ["contact_id"], _CONTACT_KEY, widen=add_product_codes
    )


def attach_reactions(offers: DataFrame, reactions: DataFrame) -> DataFrame:
    """Add the five reaction flags, producing one row per reaction by this customer to the offer."""
    reaction_flags = reactions.select(
        "offer_id", F.col("gold_customer_id").alias("customer_id"), *REACTION_FLAGS
    )
    return attach(
        offers, reaction_flags, ["offer_id", "customer_id"], _CONTACT_KEY, sparse=True
    )


def contacted_offers(
    personal_offers: DataFrame, contact_offers: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the personal offers linked to any of ``contacts``, preserving duplicates."""
    contacted_offer_ids = (
        skew_safe_join(contact_offers, contacts, ["contact_id"], "left_semi")
        .select("offer_id")
        .distinct()
    )
    offers = personal_offers.select("offer_id", "participant_id", "product_cd")
    return skew_safe_join(offers, contacted_offer_ids, ["offer_id"], "left_semi")


def attach_offer_product(offers: DataFrame, personal_offers: DataFrame) -> DataFrame:
    """Add the offer's ``product_cd``."""
    return attach(
        offers,
        personal_offers.select("offer_id", "product_cd"),
        ["offer_id"],
        _CONTACT_KEY,
    )


def attach_product_name(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name``."""
    return offers.join(
        products.select("product_cd", "product_name"), "product_cd", "left"
    )


def distinct_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the distinct campaign code and name pairs; a code with two names keeps both."""
    return campaigns.select("campaign_cd", "campaign_nm").distinct()


def attach_campaign_name(
    offers: DataFrame, campaigns: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``campaign_nm``, producing one row per distinct name of the campaign code."""
    return offers.join(distinct_campaigns(campaigns), "campaign_cd", how)


def distinct_labels(dictionary: DataFrame) -> DataFrame:
    """Deduplicate the dictionary entries; a key with conflicting labels keeps them all."""
    return dictionary.select(*CAMPAIGN_PRODUCT_KEY, "crm_prod_nm").distinct()


def attach_label(
    offers: DataFrame, dictionary: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``crm_prod_nm``, the dictionary's product label for the campaign name and product code."""
    return offers.join(distinct_labels(dictionary), CAMPAIGN_PRODUCT_KEY, how)
