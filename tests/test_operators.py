"""Test generic operators against brute-force results on generated data with nulls, duplicates and ties."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import configured, collect_sorted_tuples
from touchmark.operators import timeline
from touchmark.operators.capacity import assign_within_capacity, solve_quotas
from touchmark.operators.components import connected_components
from touchmark.operators.joins import skew_safe_join, null_safe_anti_join
from touchmark.operators.ordering import (
    top_row_per_key,
    descending_nulls_last,
    number_rows,
    number_rows_per_key,
    ascending_nulls_last,
)
from touchmark.operators.timeline import count_between, max_before, sum_before

spark_hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)

keys = st.none() | st.integers(0, 2)
# Timestamps before and after the Unix epoch, spaced microseconds, minutes or years apart.
timestamp_strategy = st.none() | st.builds(
    lambda offset, unit: datetime(1970, 1, 1) + offset * unit,
    st.integers(-3, 3),
    st.sampled_from(
        [timedelta(microseconds=1), timedelta(seconds=30), timedelta(days=900)]
    ),
)


@pytest.fixture(scope="module", autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that even small inputs span multiple tasks."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    "few", [0, 4, 500], ids=["all keys busy", "some keys busy", "no key busy"]
)
@spark_hypothesis_settings
@given(
    st.lists(st.tuples(keys, timestamp_strategy, timestamp_strategy), min_size=40),
    st.lists(st.tuples(keys, timestamp_strategy), min_size=40),
)
def test_count_between(spark, few, rows, events):
    def count_events(key, start, end) -> int:
        if key is None or start is None:
            return 0
        return sum(
            event_key == key and ts is not None and start < ts < (end or datetime.max)
            for event_key, ts in events
        )

    result_df = count_between(
        spark.createDataFrame(rows, "key int, start timestamp_ntz, end timestamp_ntz"),
        spark.createDataFrame(events, "key int, time timestamp_ntz"),
        ["key"],
        "start",
        "end",
        "found",
        few,
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(
        (*row, count_events(*row)) for row in rows
    )


@pytest.mark.parametrize(
    ("long_timeline", "singled_out"),
    [(10_000, 5000), (6, 5000), (6, 1)],
    ids=["uncut", "some cut", "all cut"],
)
def test_running_aggregates_are_independent_of_time_bucketing(
    spark, monkeypatch, long_timeline, singled_out
):
    monkeypatch.setattr(timeline, "_LONG_TIMELINE", long_timeline)
    monkeypatch.setattr(timeline, "_MAX_SINGLED_OUT", singled_out)
    rng = random.Random(0)
    steps = [
        timedelta(microseconds=1),
        timedelta(seconds=0.4),
        timedelta(seconds=25),
        timedelta(hours=9),
    ]
    values = {
        (
            key,
            datetime(1970, 1, 1) + rng.randint(-9, 9) * rng.choice(steps),
        ): rng.choice([None, *range(-9, 99)])
        for key in [1] * 200 + [2] * 20 + [3] * 3
    }
    events_df = spark.createDataFrame(
        [(*key_and_ts, value) for key_and_ts, value in values.items()],
        "key int, time timestamp_ntz, v int",
    )
    preceding_values = [
        [
            value
            for (event_key, event_ts), value in values.items()
            if event_key == key and event_ts < ts and value is not None
        ]
        for key, ts in sorted(values)
    ]
    for running_agg, reference_agg in [
        (sum_before, sum),
        (max_before, lambda xs: max(xs, default=None)),
    ]:
        assert [
            row[-1]
            for row in collect_sorted_tuples(
                running_agg(events_df, ["key"], ["time"], "v")
            )
        ] == list(map(reference_agg, preceding_values))


@spark_hypothesis_settings
@given(st.lists(st.tuples(keys, st.integers(0, 9)), min_size=40))
def test_number_rows_globally_and_per_key(spark, rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    sorted_keys = [key for key, _ in sorted_rows]
    df = spark.createDataFrame(rows, "key int, value int")
    assert collect_sorted_tuples(number_rows(df, ["key", "value"], "no")) == [
        (*row, row_num) for row_num, row in enumerate(sorted_rows, 1)
    ]
    per_key_df = number_rows_per_key(df, ["key"], ["value"])
    assert collect_sorted_tuples(
        per_key_df, "key", "value", "position", "group_size", "rows_before"
    ) == [
        (
            key,
            value,
            row_num - sorted_keys.index(key),
            sorted_keys.count(key),
            sorted_keys.index(key),
        )
        for row_num, (key, value) in enumerate(sorted_rows, 1)
    ]


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "no").collect() == []


def test_rankings_sort_nulls_last_and_handle_extreme_values(spark):
    df = spark.createDataFrame(
        [
            (1, None, None, None),
            (1, -(2**63), "🎁", datetime.min),
            (1, 2**63 - 1, "～", datetime.max),
            (None, 0, "", None),
        ],
        "key int, number bigint, text string, time timestamp_ntz",
    )
    for ranking in (
        descending_nulls_last("number"),
        ascending_nulls_last("text"),
        descending_nulls_last("time"),
    ):
        assert collect_sorted_tuples(
            top_row_per_key(df, ["key"], ranking), "key", "number"
        ) == [(None, 0), (1, 2**63 - 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, how):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key bigint, own string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key int, found string"
    )
    assert collect_sorted_tuples(
        skew_safe_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    left_df = spark.createDataFrame(
        [(1, None), (None, 1), (None, None), (0, 0)], "a int, b int"
    )
    right_df = spark.createDataFrame(
        [(1, None), (None, None), (None, None)], "a int, b int"
    )
    assert collect_sorted_tuples(null_safe_anti_join(left_df, right_df)) == [
        (None, 1),
        (0, 0),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((node, node + 1) for node in range(1000, 1100)),
    ]
    edges += [(2500, node) for node in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(220)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.tuples(*[st.integers(-2, 9)] * 3), st.integers(1, 2)), max_size=3
    ),
    st.tuples(*[st.integers(0, 3)] * 3),
)
def test_quotas_are_optimal(classes, capacities):
    rows = [(*values, 0) for values, size in classes for _ in range(size)]
    optimal_total = max(
        sum(row[option] for row, option in zip(rows, assignment))
        for assignment in product(range(4), repeat=len(rows))
        if all(
            assignment.count(option) <= capacity
            for option, capacity in enumerate(capacities)
        )
    )
    values = np.array([values for values, _ in classes]).reshape(-1, 3)
    sizes = np.array([size for _, size in classes])
    quotas = solve_quotas(values, sizes, capacities)
    assert (
        (quotas >= 0).all()
        and (quotas.sum(axis=0) <= capacities).all()
        and (quotas.sum(axis=1) <= sizes).all()
    )
    assert (quotas * values).sum() == optimal_total


def test_assignment_prefers_global_optimum_over_greedy_choice(spark):
    df = spark.createDataFrame(
        [(1, [10, 9]), (2, [8, None]), (3, [1, 1])], "id int, worth array<bigint>"
    )
    assert collect_sorted_tuples(
        assign_within_capacity(df, "id", F.col("worth"), [1, 1]), "id", "option"
    ) == [(1, 1), (2, 0)]


@pytest.mark.parametrize("seed", range(4))
def test_price_based_assignment_matches_exact_solver_total(spark, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(-1, [4, 10**6][seed % 2], (150, 3))
    capacities = rng.integers(0, 40 + 20 * seed, 3).tolist()
    df = spark.createDataFrame(
        list(enumerate(values.tolist())), "id int, worth array<bigint>"
    )
    ids, options = zip(
        *collect_sorted_tuples(
            assign_within_capacity(df, "id", F.col("worth"), capacities), "id", "option"
        )
    )
    assert (
        len(set(ids)) == len(ids)
        and (np.bincount(options, minlength=3) <= capacities).all()
    )
    assert (
        values[ids, options].sum()
        == (solve_quotas(values, np.ones(150, int), capacities) * values).sum()
    )


def test_assignment_handles_high_cardinality_values(spark):
    """The top 50,000 of 120,000 rows get the option worth twice as much, and the next 30,000 get the other."""
    assigned_df = assign_within_capacity(
        spark.range(120_000), "id", F.expr("array(id, 2 * id)"), [30_000, 50_000]
    )
    id_ranges_df = assigned_df.groupBy("option").agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    assert collect_sorted_tuples(id_ranges_df) == [
        (0, 40_000, 69_999, 30_000),
        (1, 70_000, 119_999, 50_000),
    ]
