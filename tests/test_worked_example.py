"""Tests for the audit and analytics jobs on a small example dataset, against hand-calculated results.

All touches are for the pills product, and each offer ID is its contact ID plus 10. 1 January 2024 is a Monday.
Requests 1, 4, 5 and 7 are attributed to contacts 2, 3, 5 and 7, respectively.
"""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest

from tests.support import collect_sorted_tuples
from tests.tables import Tables, make_timestamp
from touchmark.catalog import JOB_GROUPS, JOBS

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def story() -> Tables:
    tables = Tables().add("branch_dict", branch_id=7, branch_nm="Север")
    tables.add(
        "campaign_dict", campaign_nm="B", product_cd="pills", crm_prod_nm="Pills"
    )
    # Customer 1 makes a request one microsecond before contact 2, and another exactly when contact 1's window closes.
    tables.touch(1, 1, "01-01 10:00", campaign="A", participant_id=100)
    tables.touch(2, 1, "01-03 23:00", "telegramm", campaign="B", participant_id=200)
    tables.request(1, 1, "01-03 22:59:59.999999", issue=(1, "01-05", 100.0)).request(
        2, 1, "01-08"
    )
    tables.request(3, 1, "01-02", "monkey", issue=(2, "01-01", -5.0))
    tables.batch(1, "01-01 10:00").batch(1, "01-02 12:00").batch(1, "01-02 12:00")
    tables.add("client_register", gold_customer_id=1, branch_entity_id=7)
    tables.add("customer_reactions", offer_id=12, gold_customer_id=1, think_resp=1)
    tables.add("customer_reactions", offer_id=12, gold_customer_id=1, agree_resp=1)
    # Customer 2 is in the control group, has an unknown branch, and makes a request in the window's last second.
    tables.touch(3, 2, "01-01 10:00", campaign="A", ctrl_grp_flg=1, participant_id=100)
    tables.request(4, 2, "01-07 23:59:59", issue=(3, "07-01", 40.0))
    tables.add("client_register", gold_customer_id=2, branch_entity_id=9)
    # Customer 3 has two contacts with the same timestamp as the request, and postpones a later offer.
    tables.touch(
        4, 3, "01-01 10:00", campaign="A", delivery_status="FAILED", participant_id=4
    )
    tables.touch(5, 3, "01-01 10:00", campaign="A").touch(
        6, 3, "02-05 09:00", campaign="A"
    )
    tables.request(5, 3, "01-01 10:00").add(
        "customer_reactions", offer_id=16, gold_customer_id=3, delay_resp=1
    )
    # Customer 4 makes a request one second before a midnight contact, and another within its window.
    tables.touch(7, 4, "02-01", campaign="A").request(
        6, 4, "01-31 23:59:59", tariff=" КУРС "
    )
    tables.request(7, 4, "02-07", issue=(4, "02-07", 10.0))
    # Customer 5 is contacted on a Sunday and makes a request exactly one week after the start of that day.
    tables.touch(8, 5, "01-07 12:00", campaign="A").request(8, 5, "01-14")
    # Customer 9 is not registered, and one request has a null customer ID.
    tables.contact(9, 9, "01-02 08:00", "sms", participant_id=200).request(
        9, 9, "01-02"
    ).request(10, None, "01-02")
    costs = [
        ("telepathy", 100, "01-01 10:00"),
        ("telepathy", 300, "01-01 10:00"),
        ("telepathy", -1, "01-05"),
    ]
    for channel, cents, valid_from in [
        *costs,
        ("telepathy", 50, "02-01"),
        ("telegramm", 10, "01-04"),
        ("sms", 7, "01-01"),
    ]:
        tables.add(
            "channel_costs",
            channel_cd=channel,
            cost_cents=cents,
            valid_from=make_timestamp(valid_from),
        )
    return tables


EXPECTED = {
    "validate_input_tables": [
        ("client_register", "branch_entity_id", 7, 5),
        ("client_register", "gold_customer_id", 7, 0),
    ],
    "audit_orphan_keys": [
        ("batch_contacts.customer_id", 3, 0, 0, 0),
        ("client_register.branch_entity_id", 7, 5, 1, 1),
        ("contact_history.customer_id", 9, 0, 1, 1),
        ("contact_offers.campaign_cd", 8, 0, 0, 0),
        ("contact_offers.contact_id", 8, 0, 0, 0),
        ("contact_offers.offer_id", 8, 0, 0, 0),
        ("customer_reactions.offer_id", 3, 0, 0, 0),
        ("mobile_offers.gold_customer_id", 0, 0, 0, 0),
        ("personal_offers.product_cd", 8, 0, 8, 1),
    ],
    "audit_repeated_keys": [
        ("client_register", "1", 2, 2),
        ("client_register", "2", 2, 2),
        ("customer_reactions", "12/1", 2, 2),
    ],
    "audit_dictionary_coverage": [
        ("A", "pills", 7, 1, "ok"),
        ("B", "pills", 1, 2, "conflict"),
    ],
    "quarantine_bad_requests": [
        (
            "monkey",
            "Курс",
            1,
            3,
            make_timestamp("01-02"),
            2,
            make_timestamp("01-01"),
            None,
            -5,
            "issue_before_request,negative_amount",
        ),
        (
            "pills",
            "Курс",
            None,
            10,
            make_timestamp("01-02"),
            None,
            None,
            None,
            None,
            "no_customer",
        ),
    ],
    "unattributed_request_reasons": [
        ("monkey", "never_touched", 1, -5, 1.0),
        ("pills", "before_first_touch", 1, 0, 1 / 9),
        ("pills", "covered", 4, 150, 4 / 9),
        ("pills", "incomplete", 1, 0, 1 / 9),
        ("pills", "unregistered", 1, 0, 1 / 9),
        ("pills", "window_closed", 2, 0, 2 / 9),
    ],
    # Contact 2 fans out to eight report rows: 2 register rows x 2 reactions x 2 labels.
    "reconcile_report_totals": [
        ("report", 17, 12, 11, 890, 8, 740),
        ("responses", 8, 4, 3, 150, 0, 0),
        ("winners", 4, 4, 3, 150, 0, 0),
    ],
    "audit_doubtful_credits": [
        ("pills", "telegramm", 1, 0, 0, 1, 1, 100, 0),
        ("pills", "telepathy", 3, 1, 0, 0, 1, 40, 1),
    ],
    "campaign_performance": [
        ("pills", "A", "telepathy", 7, 5, 3, 3, 2, 50, 0.6),
        ("pills", "B", "telegramm", 1, 1, 1, 1, 1, 100, 1.0),
    ],
    "campaign_return_on_cost": [
        (None, 1, 0, 0.07, 0, 0, None, 0.0),
        ("A", 6, 0, 13.0, 3, 50, 13 / 3, 50 / 13),
        ("B", 1, 1, 0.0, 1, 100, 0.0, None),
    ],
    "branch_response_subtotals": [
        ("branch", None, None, 6, 4, 3, 3, 50),
        ("branch", 7, None, 2, 1, 1, 1, 100),
        ("branch_product", None, "pills", 6, 4, 3, 3, 50),
        ("branch_product", 7, "pills", 2, 1, 1, 1, 100),
        ("product", None, "pills", 8, 5, 4, 4, 150),
        ("total", None, None, 8, 5, 4, 4, 150),
    ],
    "best_campaigns_per_month": [
        ("pills", JANUARY, 1, "B", 1, 100, None),
        ("pills", JANUARY, 2, "A", 2, 40, None),
        ("pills", FEBRUARY, 1, "A", 1, 10, 2),
    ],
    "control_group_uplift": [
        ("pills", "A", 4, 1, 3, 1, -0.25, -0.25 / sqrt(0.2)),
        ("pills", "B", 1, 0, 1, 0, None, None),
    ],
    "multi_touch_credit": [
        ("pills", "A", "telepathy", 3.0, 4.0, 3.5, 3.2, 100.0),
        ("pills", "B", "telegramm", 1.0, 0.0, 0.5, 0.8, 50.0),
    ],
    "prior_touch_attribution": [
        (
            "pills",
            1,
            1,
            make_timestamp("01-03 22:59:59.999999"),
            100,
            2,
            12,
            1,
            11,
            "moved",
        ),
        (
            "pills",
            4,
            2,
            make_timestamp("01-07 23:59:59"),
            40,
            3,
            13,
            None,
            None,
            "lost",
        ),
        ("pills", 5, 3, make_timestamp("01-01 10:00"), None, 5, 15, 5, 15, "same"),
        ("pills", 7, 4, make_timestamp("02-07"), 10, 7, 17, 7, 17, "same"),
    ],
    # Coalition values: {telepathy} = 1/2, {telepathy, telegramm} = 1, {sms} = 1.
    "shapley_channel_credit": [
        ("email", 0, -5 / 24),
        ("sms", 1, 1 / 8),
        ("telegramm", 1, -1 / 24),
        ("telepathy", 5, 1 / 8),
    ],
    "window_length_sensitivity": [
        *(
            ("pills", "telegramm", *row)
            for row in [
                (1, 1, 100),
                (3, 1, 100),
                (7, 2, 100),
                (14, 2, 100),
                (30, 2, 100),
            ]
        ),
        *(
            ("pills", "telepathy", *row)
            for row in [(1, 1, 0), (3, 2, 100), (7, 4, 150), (14, 6, 150), (30, 6, 150)]
        ),
    ],
    "response_lag_curve": [
        ("pills", "telegramm", -1, 1, 1.0),
        ("pills", "telepathy", 0, 1, 1 / 3),
        ("pills", "telepathy", 144, 1, 2 / 3),
        ("pills", "telepathy", 157, 1, 1.0),
    ],
    "cross_product_responses": [
        ("pills", "monkey", 1, 1, -5),
        ("pills", "pills", 4, 0, 0),
    ],
    "daily_channel_delivery": [
        ("sms", date(2024, 1, 2), 1, 0, 0, 1, 0.0),
        ("telegramm", date(2024, 1, 3), 1, 0, 0, 1, 0.0),
        ("telepathy", JANUARY, 4, 1, 1, 3, 1 / 3),
        ("telepathy", date(2024, 1, 7), 1, 0, 0, 1, 1 / 4),
        ("telepathy", FEBRUARY, 1, 0, 0, 1, 0.0),
        ("telepathy", date(2024, 2, 5), 1, 0, 0, 1, 0.0),
    ],
    "batch_follow_up_effect": [
        ("pills", "telegramm", 0, 1, 1, 1.0),
        ("pills", "telepathy", 0, 6, 3, 0.5),
        ("pills", "telepathy", 1, 1, 0, 0.0),
    ],
    "contact_fatigue_curve": [("pills", 1, 5, 4, 0.8), ("pills", 2, 1, 0, 0.0)],
    "reaction_funnel": [
        ("pills", "agree", 1, 1, 1, 100),
        ("pills", "delay", 1, 0, 0, 0),
        ("pills", "none", 6, 3, 2, 50),
    ],
    "follow_up_call_list": [
        ("pills", 3, 6, 16, make_timestamp("02-05 09:00"), "delay")
    ],
    "campaign_audience_overlap": [("A", "B", 5, 1, 1, 0.2)],
    "customer_response_profile": [
        (1, 2, make_timestamp("01-03 23:00"), 3, 2, make_timestamp("01-08"), 95, 1, 1),
        (
            2,
            1,
            make_timestamp("01-01 10:00"),
            1,
            1,
            make_timestamp("01-07 23:59:59"),
            40,
            1,
            2,
        ),
        (
            3,
            3,
            make_timestamp("02-05 09:00"),
            1,
            1,
            make_timestamp("01-01 10:00"),
            0,
            1,
            4,
        ),
        (4, 1, make_timestamp("02-01"), 2, 1, make_timestamp("02-07"), 10, 1, 3),
        (5, 1, make_timestamp("01-07 12:00"), 1, 1, make_timestamp("01-14"), 0, 0, 4),
    ],
    "weekly_cohort_conversion": [
        ("pills", JANUARY, 0, 4, 3, 0.75),
        ("pills", JANUARY, 1, 4, 1, 1.0),
        ("pills", date(2024, 1, 29), 0, 1, 1, 1.0),
    ],
    "channel_paths_to_request": [
        ("monkey", "none", 1, -5),
        ("pills", "batch>telepathy>batch", 1, 100),
        ("pills", "none", 4, 0),
        ("pills", "telepathy", 3, 50),
        ("pills", "telepathy>batch>telegramm", 1, 0),
    ],
    "link_customer_identities": [
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
        (9, 1, 3),
    ],
    "monthly_tariff_funnel": [
        ("monkey", "курс", JANUARY, 1, 1, 1.0, -5, -5.0),
        ("pills", "курс", JANUARY, 8, 2, 0.25, 140, 70.0),
        ("pills", "курс", FEBRUARY, 1, 1, 1.0, 10, 10.0),
    ],
    "time_to_issue_curve": [
        ("pills", 0, 1, 0, 9, 8 / 9),
        ("pills", 2, 1, 0, 8, 7 / 9),
        *(
            ("pills", days, 0, 1, at_risk, 7 / 9)
            for days, at_risk in [(151, 7), (168, 6), (174, 5), (175, 4)]
        ),
        ("pills", 180, 0, 2, 3, 7 / 9),
        ("pills", 181, 0, 1, 1, 7 / 9),
    ],
    "product_basket_rules": [
        ("monkey", "pills", 1, 1.0, 1.0),
        ("pills", "monkey", 1, 1 / 6, 1.0),
    ],
}
# These two jobs return many rows, so EXPECTED lists only the rows matching these filters.
RESULT_FILTERS = {
    "validate_input_tables": "table_name = 'client_register'",
    "window_length_sensitivity": "request_cnt > 0",
}


@pytest.fixture(scope="module")
def mart(shared_mart, tmp_path_factory):
    return shared_mart(story().write(tmp_path_factory.mktemp("story")))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, mart, name):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in EXPECTED[name]
    ]
    assert (
        collect_sorted_tuples(
            JOBS[name](spark, mart).filter(RESULT_FILTERS.get(name, "true"))
        )
        == expected
    )


def test_example_covers_all_jobs_except_those_needing_dedicated_tests():
    jobs = {
        job.__name__ for group in ("Audits", "Analytics") for job in JOB_GROUPS[group]
    }
    assert jobs - set(EXPECTED) == {
        "contact_pressure_breaches",
        "draw_control_group",
        "markov_campaign_attribution",
    }


def test_frequency_cap_window_excludes_168_hour_boundary(spark, tmp_path):
    tables = (
        Tables()
        .contact(1, 1, "01-01")
        .contact(1, 1, "01-04")
        .contact(9, 1, "01-04", ctrl_grp_flg=1)
    )
    for contact_id, contact_time in enumerate(
        ["01-02", "01-02", "01-03", "01-03", "01-08", "01-08 01:00", "01-08 01:00"], 2
    ):
        tables.contact(contact_id, 1, contact_time, "sms")
    breaches_df = JOBS["contact_pressure_breaches"](spark, tables.write(tmp_path))
    assert collect_sorted_tuples(breaches_df, "contact_id", "recent_cnt") == [
        (7, 7),
        (8, 7),
    ]
