"""Test that every job expressible in SQL returns exactly the same rows as its SQL definition."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_sql_definition
from touchmark import Mart
from touchmark.catalog import JOB_GROUPS, JOBS

# Maps job names to SQL definition names where the two differ.
DEFINITION_ALIASES = {
    "append_mobile_contacts": "mobile_communications",
    "append_table": "build_communications",
    "attach_branch": "stage_contacts_with_branch",
    "attach_crm_product": "outbound_communications",
    "attach_product_name": "stage_offer_products",
    "attach_reactions": "stage_offers_and_reactions",
    "attach_response_metrics": "campaign_response_report",
    "conform_mobile_contacts": "mobile_communications",
    "count_batch_contacts": "attribute_responses",
    "materialize_table": "outbound_communications",
    "union_channels": "build_communications",
    "union_products": "normalize_requests",
    "write_responses": "attribute_responses",
}
TESTED_ELSEWHERE = {
    "replace_product_responses",
    "erase_expired_customers",
    "publish_report_tables",
    "draw_control_group",
    "markov_campaign_attribution",
}


def names(*groups: str) -> list[str]:
    return [
        job.__name__
        for group in groups
        for job in JOB_GROUPS[group]
        if job.__name__ not in TESTED_ELSEWHERE
    ]


def assert_matches_definition(
    spark, job_name: str, folder: str, mart: Mart | None = None
) -> int:
    expected = run_sql_definition(DEFINITION_ALIASES.get(job_name, job_name), folder)
    assert_same_rows(JOBS[job_name](spark, mart or folder), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", names("Report", "Audits", "Analytics", "Single steps"))
def test_matches_sql_definition_on_messy_data(spark, messy, name):
    assert assert_matches_definition(spark, name, messy) > 0


@pytest.mark.parametrize("name", names("Report", "Audits", "Analytics"))
def test_matches_sql_definition_on_sample_with_shared_mart(
    spark, sample, shared_mart, name
):
    assert assert_matches_definition(spark, name, sample, shared_mart(sample)) > 0


@pytest.mark.parametrize("name", names("Report", "Audits", "Analytics"))
def test_matches_sql_definition_on_empty_input(spark, empty, name):
    assert_matches_definition(spark, name, empty)


def test_daily_touch_counts_sum_to_in_window_pair_count(spark, messy):
    touch_counts = (
        JOBS["match_response_window"](spark, messy).toArrow()["touch_cnt"].to_pylist()
    )
    assert (
        sum(touch_counts)
        == run_sql_definition("covering_pairs", messy).num_rows
        > len(touch_counts)
    )
