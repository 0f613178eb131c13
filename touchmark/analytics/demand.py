"""Request and issue metrics, independent of campaign attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day, truncate_to_month
from touchmark.functions.measures import sum_amounts, safe_divide
from touchmark.operators.joins import union_by_name
from touchmark.operators.ordering import number_rows_per_key
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin


def monthly_tariff_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate requests, issues, and total and median amounts by product, tariff and request month.

    The exact median is computed from the middle rows of a distributed sort, because Spark's
    built-in exact percentile would hold all amounts for a large tariff in a single task.
    """
    group_cols = ["crm_prod_nm", "tariff", "month_start"]
    requests = (
        Mart.of(spark, source)
        .current_requests.dropna(subset="request_dt")
        .withColumns(
            {
                "tariff": F.nullif(F.lower(F.trim("product_nm")), F.lit("")),
                "month_start": truncate_to_month("request_dt"),
            }
        )
    )
    funnel_rows = pin(
        requests.select(*group_cols, "request_id", "issue_id", "issue_sum")
    )
    ranked = number_rows_per_key(
        funnel_rows.filter(F.isnotnull("issue_sum")),
        group_cols,
        ["issue_sum", "request_id"],
    )
    is_median_row = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    return (
        union_by_name(ranked, funnel_rows.filter(F.isnull("issue_sum")))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("request_cnt"),
            F.count("issue_id").alias("issue_cnt"),
            safe_divide(F.count("issue_id"), F.count("*")).alias("issue_rate"),
            sum_amounts().alias("issue_sum"),
            F.avg(F.when(is_median_row, F.col("issue_sum")))
            .cast("double")
            .alias("median_sum"),
        )
    )


def time_to_issue_curve(
    spark: SparkSession, source: Source, last_day: str = "2024-06-30"
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the number of days from request to issue.

    Requests still open at the end of ``last_day`` are right-censored at that date, so recent
    requests do not bias the estimate toward short wait times.
    """
    end_date = F.lit(last_day).cast("date")
    request_date = truncate_to_day("request_dt")
    issue_date = truncate_to_day("issue_dt")
    is_issued = F.coalesce(issue_date <= end_date, F.lit(False))
    duration_counts = (
        Mart.of(spark, source)
        .current_requests.filter(
            (request_date <= end_date)
            & F.expr("issue_dt IS NULL OR issue_dt >= request_dt")
        )
        .groupBy(
            "crm_prod_nm",
            F.datediff(F.least(issue_date, end_date), request_date).alias("wait_days"),
        )
        .agg(
            F.count_if(is_issued).alias("issued_cnt"),
            F.count_if(~is_issued).alias("open_cnt"),
        )
    )
    product_window = Window.partitionBy("crm_prod_nm")
    at_risk = F.sum(F.col("issued_cnt") + F.col("open_cnt")).over(
        product_window.orderBy(F.desc("wait_days"))
    )
    survival_prob = F.product(1 - safe_divide("issued_cnt", "at_risk_cnt")).over(
        product_window.orderBy("wait_days")
    )
    return duration_counts.withColumn("at_risk_cnt", at_risk).withColumn(
        "still_waiting", survival_prob
    )


def product_basket_rules(
    spark: SparkSession, source: Source, min_percent: float = 1
) -> DataFrame:
    """Find association rules between products requested by the same customer, for cross-selling.

    ``min_percent`` is the minimum support: the percentage of customers who requested all of a rule's products.
    Identical baskets are aggregated first, so later steps scale with the number of distinct itemsets.
    """
    baskets = (
        Mart.of(spark, source)
        .requests.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("crm_prod_nm")).alias("basket"))
        .groupBy("basket")
        .count()
    )
    subsets = F.aggregate(
        "basket",
        F.array(F.array()).cast("array<array<string>>"),
        lambda acc, product: F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, product))
        ),
    )
    support = pin(
        baskets.select(F.explode(subsets).alias("products"), "count")
        .groupBy("products")
        .agg(F.sum("count").alias("basket_cnt"))
    )
    total_baskets = support.agg(F.max("basket_cnt")).scalar()
    confidence = safe_divide("basket_cnt", "if_cnt")
    return (
        support.filter(
            (F.size("products") > 1)
            & (F.col("basket_cnt") * 100 >= total_baskets * min_percent)
        )
        .withColumn("then_product", F.explode("products"))
        .withColumn("then_set", F.array("then_product"))
        .withColumn("if_set", F.array_except("products", "then_set"))
        .join(support.toDF("if_set", "if_cnt"), "if_set")
        .join(support.toDF("then_set", "then_cnt"), "then_set")
        .select(
            F.array_join("if_set", "+").alias("if_products"),
            "then_product",
            "basket_cnt",
            confidence.alias("confidence"),
            (confidence / safe_divide("then_cnt", total_baskets)).alias("lift"),
        )
    )
