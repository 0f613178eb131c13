"""Test analytics that have no SQL definition against brute-force results and invariants."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.support import run_sql_definition, frame, collect_sorted_tuples
from tests.tables import Tables
from touchmark.analytics.control_groups import draw_control_group
from touchmark.analytics.markov import markov_campaign_attribution
from touchmark.analytics.overlap import count_shared

START, CONVERSION, LOSS = range(3)


def count_journey_transitions(folder: str) -> dict[str, Counter]:
    """Count state transitions across all customer journeys, per product."""
    touches = frame(run_sql_definition("dated_touches", folder))
    requests = (
        frame(run_sql_definition("request_rows", folder))
        .groupby(["crm_prod_nm", "customer_id"])
        .request_dt.agg(list)
    )
    transitions: dict[str, Counter] = {}
    for key, rows in touches.groupby(["crm_prod_nm", "customer_id"]):
        journey = sorted(set(zip(rows.contact_dttm, rows.campaign_nm)))
        converted_at = min(
            (time for time in requests.get(key, []) if time >= journey[0][0]),
            default=None,
        )
        states = [
            START,
            *(
                campaign
                for time, campaign in journey
                if converted_at is None or time <= converted_at
            ),
            CONVERSION if converted_at else LOSS,
        ]
        transitions.setdefault(key[0], Counter()).update(pairwise(states))
    return transitions


def compute_conversion_probability(
    transitions: Counter, removed_campaign: str | None = None
) -> float:
    states = [
        START,
        CONVERSION,
        LOSS,
        *{target for _, target in transitions if isinstance(target, str)},
    ]
    count_matrix = np.diag([0.0, 1.0, 1.0] + [0.0] * (len(states) - 3))
    for (source, target), count in transitions.items():
        count_matrix[
            states.index(source),
            LOSS if target == removed_campaign else states.index(target),
        ] += count
    return np.linalg.matrix_power(
        count_matrix / count_matrix.sum(axis=1, keepdims=True), 1 << 14
    )[START, CONVERSION]


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_removal_effects_match_brute_force(spark, request, tables):
    folder, expected = request.getfixturevalue(tables), []
    for product, transitions in sorted(count_journey_transitions(folder).items()):
        campaigns = sorted(
            {target for _, target in transitions if isinstance(target, str)}
        )
        effects = np.array(
            [
                1
                - compute_conversion_probability(transitions, campaign)
                / compute_conversion_probability(transitions)
                for campaign in campaigns
            ]
        )
        conversions = sum(
            count for (_, target), count in transitions.items() if target == CONVERSION
        )
        expected += zip(
            [product] * len(campaigns),
            campaigns,
            effects,
            conversions * effects / effects.sum(),
        )
    assert collect_sorted_tuples(markov_campaign_attribution(spark, folder)) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_non_converting_campaigns_get_no_credit(spark, tmp_path):
    tables = (
        Tables()
        .touch(1, 1, "01-01", campaign="works")
        .touch(2, 1, "01-03", campaign="too late")
        .touch(3, 2, "01-01", campaign="dead end")
        .touch(4, 1, "01-01", product="monkey", campaign="never converts")
        .request(1, 1, "01-01")
    )
    assert collect_sorted_tuples(
        markov_campaign_attribution(spark, tables.write(tmp_path))
    ) == [
        ("monkey", "never converts", None, None),
        ("pills", "dead end", 0, 0),
        ("pills", "works", 1, 1),
    ]


def test_overlap_counts_are_independent_of_tile_size():
    rng = np.random.default_rng(0)
    code_sets = [
        list(rng.choice(list("abcdefghijk"), rng.integers(1, 6), replace=False))
        for _ in range(60)
    ]
    actual = pa.Table.from_batches(
        count_shared([pa.record_batch({"codes": code_sets})], tile=4)
    ).to_pylist()
    expected = Counter(
        pair
        for codes in code_sets
        for pair in combinations_with_replacement(sorted(codes), 2)
    )
    assert sorted(tuple(row.values()) for row in actual) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_control_group_is_exact_unbiased_ten_percent_sample(spark, large_sample):
    assignments = frame(draw_control_group(spark, large_sample))
    audiences = frame(run_sql_definition("campaign_contacts", large_sample))[
        ["campaign_cd", "customer_id"]
    ].drop_duplicates()
    assert (
        len(assignments.merge(audiences, validate="1:1"))
        == len(assignments)
        == len(audiences)
    )

    campaigns = assignments.groupby("campaign_cd")
    assert (assignments.audience_cnt == campaigns.customer_id.transform("size")).all()
    assert (campaigns.in_control.sum() == np.ceil(campaigns.size() / 10)).all()
    assert (
        campaigns.customer_id.rank(pct=True)[assignments.in_control] <= 0.5
    ).mean() == pytest.approx(0.5, abs=0.03)
    prev_in_control = assignments.groupby("customer_id").in_control.shift(
        fill_value=False
    )
    assert assignments.in_control[prev_in_control].mean() == pytest.approx(
        0.1, abs=0.02
    )


def test_control_group_sampling_depends_only_on_seed(spark, messy, messy_doubled):
    assignments = collect_sorted_tuples(draw_control_group(spark, messy))
    assert (
        assignments
        == collect_sorted_tuples(draw_control_group(spark, messy_doubled))
        != collect_sorted_tuples(draw_control_group(spark, messy, seed=1))
    )


@pytest.mark.parametrize("job", [draw_control_group, markov_campaign_attribution])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
