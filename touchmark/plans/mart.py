"""Base relations shared by all jobs, derived from one warehouse and one set of settings."""

from __future__ import annotations

from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.config import Settings
from touchmark.operators import communications as enrich
from touchmark.operators import mobile
from touchmark.operators.attribution import WINNER_COLUMNS, last_touch
from touchmark.operators.joins import (
    Transform,
    dictionary_encode,
    has_key_skew,
    is_large,
    skew_safe_join,
    prune_by_ids,
    filter_by_keys,
    union_by_name,
    repartition_small_table,
)
from touchmark.operators.requests import current_requests, normalize
from touchmark.operators.touches import offers_with_product_codes, find_touches
from touchmark.operators.windows import with_responded
from touchmark.scratch import pin
from touchmark.sources.warehouse import Warehouse

# Source tables needed to derive touches from contacts.
_OFFER_TABLES = [
    "client_register",
    "contact_offers",
    "personal_offers",
    "campaigns",
    "campaign_dict",
]


class Mart:
    """Touches, requests, winners and communications as lazy DataFrames.

    Every job accepts a mart in place of a source directory. Pass one to override settings or source
    tables, or to share pinned relations across jobs::

        mart = Mart(Warehouse(spark, "/data/crm")).pin("touches", "winners")
        campaign_performance(spark, mart)
    """

    def __init__(self, warehouse: Warehouse, settings: Settings | None = None) -> None:
        self.warehouse = warehouse
        self.settings = settings or Settings()
        self._pinned: set[str] = set()

    @classmethod
    def of(
        cls, spark: SparkSession, source: Source, settings: Settings | None = None
    ) -> Mart:
        """Resolve a job's ``source`` to a mart, using ``settings`` if provided."""
        if isinstance(source, Mart):
            return source if settings is None else cls(source.warehouse, settings)
        return cls(Warehouse(spark, str(source)), settings)

    def pin(self, *relations: str) -> Mart:
        """Eagerly materialize the named relations, in order, to avoid recomputing them later."""
        for relation in relations:
            if relation not in self._pinned:
                setattr(self, relation, pin(getattr(self, relation)))
                self._pinned.add(relation)
        return self

    def with_tables(self, **tables: DataFrame) -> Mart:
        """Return a mart with the given DataFrames overriding source tables."""
        return Mart(self.warehouse.with_tables(**tables), self.settings)

    def for_load(self, contacts: DataFrame, with_reactions: bool = False) -> Mart:
        """Return a mart for an incremental load of contacts, pruning the large tables to avoid full shuffles."""
        register, contact_offers, *_ = self.tables(*_OFFER_TABLES)
        offers = prune_by_ids(contact_offers, contacts.select("contact_id"))
        offer_id_tables = (
            ["personal_offers", "customer_reactions"]
            if with_reactions
            else ["personal_offers"]
        )
        return self.with_tables(
            contact_history=contacts,
            contact_offers=offers,
            client_register=prune_by_ids(
                register, contacts.selectExpr("customer_id AS gold_customer_id")
            ),
            **{
                name: prune_by_ids(self.table(name), offers.select("offer_id"))
                for name in offer_id_tables
            },
        )

    def for_responses(self) -> Mart:
        """Return a mart with pruned sources that retains all outbound communications for the configured products.

        A product label requires a campaign and product code listed in the campaign dictionary, so other offers,
        their contacts and their reactions can be dropped before the first shuffle. Unlabelled communications
        may be incomplete.
        """
        table_names = ["contact_history", *_OFFER_TABLES, "customer_reactions"]
        (
            contacts,
            _,
            contact_offers,
            personal_offers,
            campaigns,
            campaign_dict,
            reactions,
        ) = self.tables(*table_names)
        if not is_large(contacts):
            return self
        labels = campaign_dict.filter(
            F.col("crm_prod_nm").isin(self.settings.product_names)
        )
        pruned_contact_offers = filter_by_keys(
            contact_offers,
            campaigns.join(labels, "campaign_nm", "left_semi").select("campaign_cd"),
        )
        pruned_personal_offers = filter_by_keys(
            personal_offers, labels.select("product_cd")
        )
        return self.with_tables(
            contact_history=prune_by_ids(
                contacts, pruned_contact_offers.select("contact_id")
            ),
            contact_offers=pruned_contact_offers,
            personal_offers=pruned_personal_offers,
            customer_reactions=prune_by_ids(
                reactions, pruned_personal_offers.select("offer_id")
            ),
        )

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name)

    def tables(self, *names: str) -> list[DataFrame]:
        return self.warehouse.tables(*names)

    @cached_property
    def requests(self) -> DataFrame:
        """Normalized request rows for the configured products, including duplicates."""
        return normalize(self.table("product_requests"), self.settings.products)

    @cached_property
    def current_requests(self) -> DataFrame:
        """The latest row for each request with a non-null id."""
        return current_requests(self.requests)

    @cached_property
    def batches(self) -> DataFrame:
        """Batch follow-ups for the configured products, including duplicates."""
        batch_contacts = self.table("batch_contacts").select(
            "customer_id", "contact_dt", "crm_prod_nm"
        )
        return batch_contacts.filter(
            F.col("crm_prod_nm").isin(self.settings.product_names)
        )

    @cached_property
    def _gather(self) -> bool:
        """Whether to repartition by contact or offer id, which saves one shuffle per table."""
        contacts, _, contact_offers, personal_offers, *_ = self.tables(
            "contact_history", *_OFFER_TABLES
        )
        contact_keys = (
            table.select("contact_id") for table in (contacts, contact_offers)
        )
        offer_keys = (
            table.select("offer_id") for table in (contact_offers, personal_offers)
        )
        return is_large(contacts) and not has_key_skew(*contact_keys, *offer_keys)

    @cached_property
    def named_offers(self) -> DataFrame:
        """Contact offers across all channels, with their campaign name and product code."""
        contact_offers, personal_offers, campaigns = self.tables(
            "contact_offers", "personal_offers", "campaigns"
        )
        offers = offers_with_product_codes(
            contact_offers, personal_offers, gather=self._gather
        )
        return enrich.attach_campaign_name(offers, campaigns, "inner")

    @cached_property
    def product_offers(self) -> DataFrame:
        """Contact offers that the campaign dictionary maps to a product, deduplicated per campaign name."""
        return self._product_offers(lambda df: df)

    def _product_offers(self, encode_names: Transform) -> DataFrame:
        labels = self.table("campaign_dict").filter(
            F.col("crm_prod_nm").isin(self.settings.product_names)
        )
        labelled_offers = enrich.attach_label(self.named_offers, labels, "inner")
        offers = encode_names(labelled_offers).select(
            "contact_id", "offer_id", "campaign_nm", "crm_prod_nm"
        )
        return (offers.repartition("contact_id") if self._gather else offers).distinct()

    @cached_property
    def touches(self) -> DataFrame:
        """Contacts eligible for response attribution, one per product, campaign and offer."""
        return self._touches(self.product_offers)

    def renamed_touches(self, encode_names: Transform) -> DataFrame:
        """Return the touches with a ``build_name_codec`` transform applied to campaign names before the shuffle."""
        return self._touches(self._product_offers(encode_names))

    def _touches(self, offers: DataFrame) -> DataFrame:
        contacts, register, *_ = self.tables("contact_history", *_OFFER_TABLES)
        return find_touches(
            contacts, register, offers, self.settings, gather=self._gather
        )

    @cached_property
    def dated_touches(self) -> DataFrame:
        """Touches with a non-null timestamp, flagged as ``responded`` if any request falls within their window."""
        return with_responded(
            self.touches.dropna(subset="contact_dttm"),
            self.requests,
            self.settings.longest_window,
        )

    @cached_property
    def winners(self) -> DataFrame:
        """One row per attributed request, with its winning touch."""
        return last_touch(self.touches, self.requests).select(WINNER_COLUMNS)

    def results_by(self, *keys: str) -> DataFrame:
        """Aggregate touch counts and attributed requests, issues and amounts by the given touch columns."""
        self.pin("touches")
        attributed_requests = self.winners.select(
            *keys, "request_dt", "issue_id", "issue_sum"
        )
        return (
            union_by_name(self.touches.select(*keys, "contact_id"), attributed_requests)
            .groupBy(*keys)
            .agg(
                F.count("contact_id").alias("touch_cnt"),
                F.count("request_dt").alias("request_cnt"),
                F.count("issue_id").alias("issue_cnt"),
                F.sum("issue_sum").alias("issue_sum"),
            )
        )

    @cached_property
    def mobile_offers(self) -> DataFrame:
        """Distinct offers shown in the mobile app."""
        return mobile.distinct_offers(
            self.table("mobile_offers"), self.settings.mobile_markers
        )

    @cached_property
    def mobile_communications(self) -> DataFrame:
        """Mobile offers in the communications schema. Assigning contact ids triggers Spark jobs on first access."""
        offers_with_branch = mobile.attach_mobile_branch(
            self.mobile_offers, *self.tables("client_register", "branch_dict")
        )
        offers_with_ids = mobile.assign_contact_ids(
            offers_with_branch, mobile.CONTACT_ORDER, self.settings.mobile_id_base
        )
        return mobile.as_communications(offers_with_ids)

    @cached_property
    def outbound_communications(self) -> DataFrame:
        """Contacts enriched with branch, offers, reactions, product and campaign, including duplicates.

        Large tables are joined first and name lookups last, so only ids and codes are shuffled.
        """
        table_names = [
            "contact_history",
            *_OFFER_TABLES,
            "customer_reactions",
            "branch_dict",
            "product_dict",
        ]
        tables = dict(zip(table_names, self.tables(*table_names)))
        channel_contacts = enrich.filter_channels(
            tables["contact_history"], self.settings.channels
        )
        contacts, decode = dictionary_encode(
            channel_contacts, enrich.DESCRIPTIVE_COLUMN_GROUPS
        )
        return (
            repartition_small_table(contacts, contacts.columns)
            .transform(enrich.join_register, tables["client_register"])
            .transform(
                enrich.attach_coded_offers,
                tables["contact_offers"],
                tables["personal_offers"],
            )
            .transform(enrich.attach_reactions, tables["customer_reactions"])
            .transform(decode)
            .transform(enrich.attach_branch, tables["branch_dict"])
            .transform(enrich.attach_product_name, tables["product_dict"])
            .transform(enrich.attach_campaign_name, tables["campaigns"])
            .transform(enrich.attach_label, tables["campaign_dict"])
            .select(enrich.COMMUNICATION_COLUMNS)
        )

    @cached_property
    def reported_contacts(self) -> DataFrame:
        """Distinct ``contact_id`` values for registered customers on the reported channels."""
        contacts, register = self.tables("contact_history", "client_register")
        channel_contacts = enrich.filter_channels(contacts, self.settings.channels)
        return (
            enrich.filter_registered(channel_contacts, register)
            .select("contact_id")
            .distinct()
        )

    @cached_property
    def campaign_pairs(self) -> DataFrame:
        """Distinct campaign name and product code pairs in the outbound communications, including nulls."""
        contact_offers, personal_offers, campaigns = self.tables(
            "contact_offers", "personal_offers", "campaigns"
        )
        offers = offers_with_product_codes(contact_offers, personal_offers, "left")
        reported_offers = skew_safe_join(
            offers, self.reported_contacts, ["contact_id"], "left_semi"
        )
        contacts_with_offers = contact_offers.select("contact_id").distinct()
        unmatched_contacts = skew_safe_join(
            self.reported_contacts, contacts_with_offers, ["contact_id"], "left_anti"
        )
        return (
            enrich.attach_campaign_name(
                union_by_name(reported_offers, unmatched_contacts), campaigns
            )
            .select(enrich.CAMPAIGN_PRODUCT_KEY)
            .distinct()
        )

    @cached_property
    def campaign_contacts(self) -> DataFrame:
        """Customer ids and contact times per campaign code, across all channels, including unregistered customers."""
        contacts, contact_offers = self.tables("contact_history", "contact_offers")
        customer_contacts = contacts.select(
            "contact_id", "customer_id", "contact_dttm"
        ).filter(F.isnotnull("customer_id"))
        campaign_codes = (
            contact_offers.select("contact_id", "campaign_cd")
            .filter(F.isnotnull("campaign_cd"))
            .distinct()
        )
        return skew_safe_join(
            customer_contacts, campaign_codes, ["contact_id"], "inner"
        ).drop("contact_id")


Source = str | PathLike | Mart
