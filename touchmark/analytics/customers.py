"""Customer profiles and cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day, truncate_to_week
from touchmark.functions.measures import to_bit_flag, sum_amounts, safe_divide
from touchmark.operators.joins import union_by_name
from touchmark.operators.ordering import number_rows_per_key
from touchmark.operators.touches import JOURNEY_KEY
from touchmark.plans.mart import Mart, Source


def customer_response_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per registered customer with contact history and request recency, frequency and monetary value.

    ``value_rank`` ranks all customers by total issued amount; ties share a rank.
    """
    mart = Mart.of(spark, source).pin("touches")
    product_flag = to_bit_flag("crm_prod_nm", mart.settings.product_names)
    activity = union_by_name(
        mart.table("client_register").selectExpr(
            "gold_customer_id AS customer_id", "true AS registered"
        ),
        mart.touches.select("customer_id", "contact_id", "contact_dttm"),
        mart.current_requests.select(
            "customer_id", product_flag.alias("product"), "request_dt", "issue_sum"
        ),
        mart.winners.selectExpr("customer_id", "true AS credited"),
    )
    profiles = (
        activity.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.bool_or("registered").alias("registered"),
            F.count("contact_id").alias("touch_cnt"),
            F.max("contact_dttm").alias("last_touch_dttm"),
            F.count("product").alias("request_cnt"),
            F.zeroifnull(F.bit_count(F.bit_or("product")))
            .cast("bigint")
            .alias("product_cnt"),
            F.max("request_dt").alias("last_request_dt"),
            sum_amounts().alias("issue_sum"),
            F.count("credited").alias("credited_cnt"),
        )
        .filter("registered")
        .drop("registered")
    )
    ranked = number_rows_per_key(
        profiles, ["issue_sum"], ["customer_id"], descending=True
    )
    return ranked.select(
        *profiles.columns, (F.col("rows_before") + 1).alias("value_rank")
    )


def weekly_cohort_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly conversion to a first request, with cohorts defined by product and week of first contact.

    Any request on or after the first contact day counts, even outside a response window.
    Every cohort has a row for week 0.
    """
    mart = Mart.of(spark, source)
    members = (
        mart.touches.groupBy(JOURNEY_KEY)
        .agg(truncate_to_day(F.min("window_start")).alias("start"))
        .dropna()
    )
    request_days = mart.requests.select(
        *JOURNEY_KEY, truncate_to_day("request_dt").alias("day")
    ).distinct()
    week_no = F.when(
        F.col("day") >= F.col("start"),
        F.floor(F.datediff("day", "start") / 7).cast("int"),
    )
    conversions = (
        members.join(request_days, JOURNEY_KEY, "left")
        .groupBy(*JOURNEY_KEY, "start")
        .agg(F.min(week_no).alias("converted"))
    )
    cohort_window = Window.partitionBy("crm_prod_nm", "cohort_week")
    # Every member also gets a week 0 row, so the count for week 0 is the cohort size.
    cohort_size = F.max("listed_cnt").over(cohort_window)
    return (
        conversions.withColumn(
            "week_no",
            F.explode(F.array_distinct(F.array(F.lit(0), F.zeroifnull("converted")))),
        )
        .groupBy(
            "crm_prod_nm", truncate_to_week("start").alias("cohort_week"), "week_no"
        )
        .agg(
            F.count("*").alias("listed_cnt"),
            F.count_if(F.expr("converted = week_no")).alias("converted_cnt"),
        )
        .select(
            "crm_prod_nm",
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "converted_cnt",
            safe_divide(
                F.sum("converted_cnt").over(cohort_window.orderBy("week_no")),
                cohort_size,
            ).alias("cumulative_rate"),
        )
    )
