"""Test that estimates match the exact results within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql_definition, frame, run_sql, collect_sorted_tuples
from tests.tables import Tables
from touchmark import Mart, Warehouse
from touchmark.catalog import JOB_GROUPS
from touchmark.estimates.amounts import (
    approx_issue_quantiles,
    bootstrap_amount_intervals,
    count_draws_in_block,
)
from touchmark.estimates.heavy_customers import approx_most_contacted_customers
from touchmark.estimates.reach import approx_campaign_reach, approx_rolling_reach


@pytest.fixture(params=["messy", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (approx_campaign_reach, "campaign_reach"),
        (approx_rolling_reach, "rolling_reach"),
    ],
)
def test_reach_is_within_error_bounds(spark, folder, job, name):
    estimated_df = job(spark, folder)
    join_keys = estimated_df.columns[:2]
    measures = estimated_df.columns[2:]
    merged = frame(estimated_df).merge(
        frame(run_sql_definition(name, folder)),
        "outer",
        join_keys,
        suffixes=("", "_true"),
        validate="1:1",
    )
    for measure in measures:
        exact = merged[f"{measure}_true"]
        assert (abs(merged[measure] - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_reach_above_sketch_capacity_ignores_order_and_duplicates(spark, empty):
    timestamp_expr = "make_timestamp_ntz(2024, 1, 1 + id % 2, 0, 0, 0)"
    contacts_df = spark.range(300_000).selectExpr(
        "id AS customer_id", f"{timestamp_expr} AS contact_dttm"
    )
    history_df = contacts_df.unionByName(
        Warehouse(spark, empty).table("contact_history"), allowMissingColumns=True
    )
    baseline, with_duplicates = (
        collect_sorted_tuples(
            approx_rolling_reach(
                spark, Mart(Warehouse(spark, tables={"contact_history": df}))
            )
        )
        for df in (
            history_df,
            history_df.union(history_df)
            .repartition(5)
            .sortWithinPartitions(F.desc("customer_id")),
        )
    )
    assert baseline == with_duplicates
    np.testing.assert_allclose(
        [row[2:] for row in baseline],
        [(150_000, 150_000), (150_000, 300_000)],
        rtol=0.03,
    )


def test_quantiles_are_within_rank_error_bounds(spark, folder):
    amounts = frame(
        run_sql(
            "SELECT feed, issue_sum FROM product_requests WHERE isfinite(issue_sum)",
            folder,
        )
    )
    quantiles = collect_sorted_tuples(approx_issue_quantiles(spark, folder))
    feeds = sorted(set(amounts.feed))
    assert [row[:2] for row in quantiles] == [
        (feed, pct) for feed in feeds for pct in (10, 50, 90, 99)
    ]
    for feed, pct, count, amount in quantiles:
        values = amounts.issue_sum[amounts.feed == feed].to_numpy()
        assert count == len(values) and amount in values
        assert (values <= amount).mean() >= pct / 100 - 0.005 and (
            values < amount
        ).mean() <= pct / 100 + 0.005


def test_most_contacted_customers_are_within_error_bounds(spark, folder):
    heavy_hitters = frame(approx_most_contacted_customers(spark, folder))
    merged = frame(run_sql_definition("contacts_per_customer", folder)).merge(
        heavy_hitters, "left", validate="1:1"
    )
    is_reported = merged.est_rows.notna()
    share = merged.row_cnt / merged.channel_rows
    assert is_reported.sum() == len(heavy_hitters) > 0
    assert is_reported[share > 0.002].all() and not is_reported[share < 0.001].any()
    assert (abs(merged.est_rows - merged.row_cnt) <= 0.001 * merged.channel_rows)[
        is_reported
    ].all()


@pytest.mark.parametrize(
    ("tables", "block_size"), [("messy", 50_000), ("sample", 50_000), ("sample", 7)]
)
def test_bootstrap_intervals_match_naive_resampling(
    spark, request, shared_mart, tables, block_size
):
    folder = request.getfixturevalue(tables)
    rng = np.random.default_rng(1)
    groups = (
        frame(run_sql_definition("credit_per_customer", folder))
        .groupby(["crm_prod_nm", "channel_cd"])
        .amount
    )
    intervals = collect_sorted_tuples(
        bootstrap_amount_intervals(spark, shared_mart(folder), block_size=block_size)
    )
    assert [row[:2] for row in intervals] == list(groups.groups)
    for product, channel, count, mean, low, high in intervals:
        values = np.sort(groups.get_group((product, channel)))
        bounds = np.quantile(
            rng.choice(values, (20_000, count)).mean(axis=1), [0.005, 0.05, 0.95, 0.995]
        )
        assert count == len(values) and mean == pytest.approx(values.mean())
        assert np.clip([low, high], bounds[::2], bounds[1::2]) == pytest.approx(
            [low, high]
        )


def test_block_sample_counts_follow_multinomial_distribution():
    sample_counts = np.array(
        [count_draws_in_block(1, 1000, 1000, block, 150, 20_000) for block in range(7)]
    )
    probabilities = np.array([0.15] * 6 + [0.1])
    assert (sample_counts.sum(axis=0) == 1000).all()
    np.testing.assert_allclose(
        sample_counts.mean(axis=1), 1000 * probabilities, atol=0.5
    )
    np.testing.assert_allclose(
        np.cov(sample_counts),
        1000 * (np.diag(probabilities) - np.outer(probabilities, probabilities)),
        atol=5,
    )


def test_bootstrap_interval_has_zero_width_for_constant_values(spark, tmp_path):
    tables = Tables()
    for customer_id in range(7):
        tables.touch(customer_id, customer_id, "01-01").request(
            customer_id, customer_id, "01-02", issue=(1, "01-03", 0.1)
        )
    ((*_, mean, low, high),) = collect_sorted_tuples(
        bootstrap_amount_intervals(spark, tables.write(tmp_path))
    )
    assert low == high == mean == 0.1


def test_bootstrap_is_deterministic(spark, messy, messy_reordered):
    first, second = (
        collect_sorted_tuples(bootstrap_amount_intervals(spark, source))
        for source in (messy, messy_reordered)
    )
    assert first == second


@pytest.mark.parametrize("job", JOB_GROUPS["Estimates"])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
