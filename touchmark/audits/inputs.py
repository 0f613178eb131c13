"""Schema, referential integrity and key uniqueness checks for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.measures import total
from touchmark.operators.joins import union_by_name
from touchmark.plans.mart import Mart, Source
from touchmark.schemas import SOURCE_TABLES

# Maps each foreign key to the column it references.
FOREIGN_KEYS = {
    "contact_history.customer_id": "client_register.gold_customer_id",
    "mobile_offers.gold_customer_id": "client_register.gold_customer_id",
    "batch_contacts.customer_id": "client_register.gold_customer_id",
    "client_register.branch_entity_id": "branch_dict.branch_id",
    "contact_offers.contact_id": "contact_history.contact_id",
    "contact_offers.offer_id": "personal_offers.offer_id",
    "customer_reactions.offer_id": "personal_offers.offer_id",
    "contact_offers.campaign_cd": "campaigns.campaign_cd",
    "personal_offers.product_cd": "product_dict.product_cd",
}

# Columns expected to uniquely identify a row. The source does not enforce these constraints.
EXPECTED_UNIQUE_KEYS = {
    "contact_history": ["contact_id"],
    "client_register": ["gold_customer_id"],
    "personal_offers": ["offer_id"],
    "branch_dict": ["branch_id"],
    "product_dict": ["product_cd"],
    "contact_offers": ["contact_id", "offer_id"],
    "customer_reactions": ["offer_id", "gold_customer_id"],
}


def validate_input_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate source schemas, then count rows and nulls for each expected column in one scan per table.

    Raises:
        SourceError: If validation fails. Lists every missing table, missing column and type mismatch.
    """
    warehouse = Mart.of(spark, source).warehouse
    warehouse.require_exact_schemas()

    def profile_table(table_name: str) -> DataFrame:
        columns = list(SOURCE_TABLES[table_name])
        null_count_exprs = (
            f"count_if({column} IS NULL) AS {column}" for column in columns
        )
        counts = warehouse.table(table_name).selectExpr(
            f"'{table_name}' AS table_name", "count(*) AS row_cnt", *null_count_exprs
        )
        return counts.unpivot(
            ["table_name", "row_cnt"], columns, "column_name", "null_cnt"
        )

    return union_by_name(*map(profile_table, SOURCE_TABLES)).select(
        "table_name", "column_name", "row_cnt", "null_cnt"
    )


def audit_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned foreign keys, which silently cause dropped rows or nulls in the report."""
    mart = Mart.of(spark, source)
    mart.tables(
        *{
            column_ref.partition(".")[0]
            for relationship in FOREIGN_KEYS.items()
            for column_ref in relationship
        }
    )
    is_orphan = F.isnotnull("value") & F.isnull("known")
    count_exprs = [
        total("uses").alias("row_cnt"),
        total(F.when(F.isnull("value"), F.col("uses"))).alias("null_rows"),
        total(F.when(is_orphan, F.col("uses"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    ]

    def select_key_values(column_ref: str, flag_column: str) -> DataFrame:
        table_name, column = column_ref.split(".")
        return mart.table(table_name).selectExpr(
            f"{column} AS value", f"1 AS {flag_column}"
        )

    def audit_foreign_key(foreign_key: str, referenced_key: str) -> DataFrame:
        return (
            union_by_name(
                select_key_values(foreign_key, "uses"),
                select_key_values(referenced_key, "known"),
            )
            .groupBy("value")
            .agg(F.sum("uses").alias("uses"), F.max("known").alias("known"))
            .agg(F.lit(foreign_key).alias("link"), *count_exprs)
        )

    return union_by_name(
        *(
            audit_foreign_key(foreign_key, referenced_key)
            for foreign_key, referenced_key in FOREIGN_KEYS.items()
        )
    )


def audit_repeated_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate values of expected unique keys, which cause join fan-out in communications.

    A ``version_cnt`` of 1 indicates exact duplicates; a higher count indicates conflicting rows.
    """

    def find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
        key_columns = EXPECTED_UNIQUE_KEYS[table_name]
        versions = (
            df.dropna(subset=key_columns).groupBy(*SOURCE_TABLES[table_name]).count()
        )
        return (
            versions.groupBy(key_columns)
            .agg(F.sum("count").alias("row_cnt"), F.count("*").alias("version_cnt"))
            .filter("row_cnt > 1")
            .withColumns(
                {
                    "table_name": F.lit(table_name),
                    "key_value": F.concat_ws("/", *key_columns),
                }
            )
            .select("table_name", "key_value", "row_cnt", "version_cnt")
        )

    return union_by_name(
        *map(
            find_duplicate_keys,
            EXPECTED_UNIQUE_KEYS,
            Mart.of(spark, source).tables(*EXPECTED_UNIQUE_KEYS),
        )
    )
