"""Test attribution against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    configured,
    run_sql_definition,
    collect_sorted_tuples,
)
from tests.tables import Tables, make_timestamp
from touchmark import Mart, Settings, campaign_response_report
from touchmark.plans.relations import last_touch_winners, product_touches
from touchmark.plans.report import attribute_mobile_responses, attribute_responses

MEASURES = [
    "request_cnt",
    "issue_cnt",
    "request_dt",
    "issue_dt",
    "issue_sum",
    "cnt_batch_contacts_after",
]


@pytest.fixture(scope="module")
def worked_case(tmp_path_factory) -> str:
    tables = (
        Tables()
        .touch(1, 1, "01-01 10:00")
        .touch(2, 1, "01-03 15:00", "telegramm")
        .touch(3, 2, "01-01 09:00", "telegramm")
        .touch(4, 3, "01-01 08:00")
        .offer(4, 99)
        .touch(5, 4, "01-01 08:00")
        .contact(5, 4, "01-01 08:00")
        .touch(6, 1, "01-01 10:00", product="monkey")
        .contact(7, 2, "01-01 11:00", "telegramm")
        .add(
            "mobile_offers",
            gold_customer_id=1,
            creation_dt="2024-01-02 12:00:00",
            offer_id="18",
            product_cd="pills",
        )
        .request(101, 1, "01-03 09:00", issue=(901, "01-05", 100.0))
        .request(102, 1, "01-04")
        .request(103, 1, "01-07 23:59:59", issue=(903, "01-20", 50.25))
        .request(104, 1, "01-08")
        .request(105, 3, "01-02")
        .request(106, 4, "01-03", issue=(906, "01-04", 10.0))
        .request(101, 1, "01-02", "monkey")
    )
    for customer_id, time in [
        (1, "01-01 10:00"),
        (1, "01-02"),
        (1, "01-04"),
        (2, "01-02"),
        (2, "03-01"),
        (4, "01-02"),
    ]:
        tables.batch(customer_id, time)
    return tables.write(tmp_path_factory.mktemp("worked"))


def test_report_matches_hand_calculated_results(spark, worked_case):
    assert collect_sorted_tuples(
        campaign_response_report(spark, worked_case),
        "contact_id",
        "offer_id",
        *MEASURES,
    ) == [
        # Credited with requests 102 (one follow-up) and 103 (two). Request 104 is just outside the window.
        (
            1,
            11,
            2,
            1,
            make_timestamp("01-04"),
            make_timestamp("01-20"),
            Decimal("50.25"),
            3,
        ),
        # Credited with request 101, although the contact was sent six hours after the request.
        (
            2,
            12,
            1,
            1,
            make_timestamp("01-03 09:00"),
            make_timestamp("01-05"),
            Decimal("100.00"),
            0,
        ),
        # Without a request, all later follow-ups count.
        (3, 13, 0, 0, None, None, None, 2),
        # Ties between offers of the same contact are broken by the highest offer ID.
        (4, 14, 0, 0, None, None, None, 0),
        (4, 99, 1, 0, make_timestamp("01-02"), None, None, 0),
        # Duplicate contact rows get the same measures and count their single follow-up twice.
        (
            5,
            15,
            1,
            1,
            make_timestamp("01-03"),
            make_timestamp("01-04"),
            Decimal("10.00"),
            2,
        ),
        (
            5,
            15,
            1,
            1,
            make_timestamp("01-03"),
            make_timestamp("01-04"),
            Decimal("10.00"),
            2,
        ),
        # Request ID 101 is reused for a different product.
        (6, 16, 1, 0, make_timestamp("01-02"), None, None, 0),
        # Neither a contact without offers nor a mobile offer counts as a touch.
        (7, None, *[None] * 6),
        (10_000_000_001, 18, *[None] * 6),
    ]


def test_windows_and_products_are_configurable(spark, worked_case):
    long_window_settings = Settings(window_days={"telegramm": 2, "telepathy": 40})
    responses_df = attribute_responses(
        spark, worked_case, settings=long_window_settings.for_product("pills")
    )
    assert collect_sorted_tuples(
        responses_df.dropna(subset="request_id"), "request_id", "contact_id"
    ) == [
        (101, 2),
        (102, 2),
        (103, 1),
        (104, 1),
        (105, 4),
        (106, 5),
    ]
    assert set(collect_sorted_tuples(responses_df, "crm_prod_nm")) == {("pills",)}


def test_reported_channel_without_window_gets_no_credit(spark, worked_case):
    mart = Mart.of(spark, worked_case, Settings(window_days={"telegramm": 1}))
    assert product_touches(spark, mart).count() == 7
    assert collect_sorted_tuples(
        last_touch_winners(spark, mart), "request_id", "contact_id"
    ) == [(101, 2)]


def test_response_window_aligns_to_calendar_days(spark, tmp_path):
    request_times = ["03-09 23:59:59.999999", "03-10", "03-10 23:59:59.999999", "03-11"]
    tables = Tables().touch(1, 1, "03-10 23:59", "telegramm")
    for request_id, request_time in enumerate(request_times):
        tables.request(request_id, 1, request_time)
    assert collect_sorted_tuples(
        last_touch_winners(spark, tables.write(tmp_path)), "request_id"
    ) == [(1,), (2,)]


def test_requests_are_deduplicated_by_request_id(spark, tmp_path):
    tables = (
        Tables()
        .touch(1, 1, "01-01")
        .touch(2, 2, "01-02", ctrl_grp_flg=1)
        .request(7, 1, "01-03")
        .request(7, 1, "01-03", issue=(2, "01-09", 5.0))
        .request(7, 1, "01-03", issue=(1, "01-10", 6.0))
        .request(None, 1, "01-03")
        .request(None, 2, "01-03")
    )
    winners_df = last_touch_winners(spark, tables.write(tmp_path))
    assert collect_sorted_tuples(
        winners_df, "request_id", "contact_id", "is_control", "issue_id"
    ) == [
        (None, 2, True, None),
        (7, 1, False, 1),
    ]


def test_labelled_mobile_offer_without_offer_id_is_credited(spark, tmp_path):
    tables = (
        Tables()
        .touch(1, 1, "01-01")
        .add("campaign_dict", campaign_nm="app", product_cd="app", crm_prod_nm="pills")
        .add(
            "mobile_offers",
            gold_customer_id=1,
            creation_dt="2024-01-02",
            product_cd="app",
        )
        .add("mobile_offers", gold_customer_id=1, creation_dt="never", product_cd="app")
        .request(7, 1, "01-03")
    )
    responses_df = attribute_mobile_responses(spark, tables.write(tmp_path))
    assert collect_sorted_tuples(responses_df, "contact_id", "request_id") == [
        (1, None),
        (10_000_000_001, 7),
        (10_000_000_002, None),
    ]


def test_report_is_independent_of_row_order_time_zone_and_partitioning(
    spark, messy, messy_reordered
):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf_overrides):
        assert_same_rows(
            campaign_response_report(spark, messy_reordered),
            run_sql_definition("campaign_response_report", messy),
        )


def test_duplicate_input_rows_do_not_change_attribution(spark, messy, messy_doubled):
    assert_same_rows(
        last_touch_winners(spark, messy_doubled),
        run_sql_definition("last_touch_winners", messy),
    )


timestamp_strategy = st.datetimes(make_timestamp("01-20"), make_timestamp("02-09")).map(
    lambda time: time.replace(minute=0, second=0, microsecond=0)
)
customers = st.integers(1, 2)
products = st.sampled_from(["pills", "monkey"])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            customers,
            timestamp_strategy,
            st.sampled_from(["telegramm", "telepathy"]),
            products,
        ),
        min_size=15,
    ),
    st.lists(st.tuples(customers, timestamp_strategy, products), min_size=15),
    st.fixed_dictionaries(
        {"telegramm": st.integers(1, 3), "telepathy": st.integers(1, 70)}
    ),
)
def test_each_request_is_attributed_to_latest_contact_in_window(
    spark, tmp_path_factory, contacts, requests, window_days
):
    tables, expected = Tables(), []
    for contact_id, contact in enumerate(contacts):
        tables.touch(contact_id, *contact)
    for request_id, (request_customer_id, request_time, request_product) in enumerate(
        requests
    ):
        tables.request(request_id, request_customer_id, request_time, request_product)
        eligible_contacts = [
            (contact_time, contact_id)
            for contact_id, (customer_id, contact_time, channel, product) in enumerate(
                contacts
            )
            if (customer_id, product) == (request_customer_id, request_product)
            and 0
            <= (request_time.date() - contact_time.date()).days
            < window_days[channel]
        ]
        if eligible_contacts:
            expected.append((request_id, max(eligible_contacts)[1]))
    mart = Mart.of(
        spark,
        tables.write(tmp_path_factory.mktemp("drawn")),
        Settings(window_days=window_days),
    )
    assert collect_sorted_tuples(mart.winners, "request_id", "contact_id") == expected
