"""Tests that periodic run detection matches a brute-force search over every period and word offset."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_sorted_tuples
from touchmark.llm import periodic_runs
from touchmark.llm.periodic_runs import RunThresholds, collapse_runs, find_runs
from touchmark.llm.queries import describe_runs


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], rule: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, keeping only the smallest period for a given span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end + period - start >= max(rule.min_words, rule.min_periods * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_summary(words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(collapsed_text.encode()).hexdigest(),
    )


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate a word list whose runs overlap, nest and end mid-period."""
    if depth == 0:
        return rng.choices(["a", "A", "é😀"], k=rng.randint(1, 2))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (pattern * 7)[: rng.randint(1, 7 * len(pattern))]


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.integers(1, 9), st.integers(3, 5))
def test_runs_in_batch_match_brute_force(seed, min_words, min_periods):
    rng = random.Random(seed)
    thresholds = RunThresholds(min_words, min_periods)
    texts = [
        " ".join(generate_nested_repeats(rng) + generate_nested_repeats(rng))
        * rng.randint(0, 1)
        for _ in range(4)
    ] * 2
    actual = periodic_runs._find_runs_in_batch(pa.array(texts), thresholds).to_pylist()
    assert [[tuple(run.values())[:3] for run in runs] for runs in actual] == [
        reference_runs(split(t), thresholds) for t in texts
    ]


def test_detects_each_period_at_min_length_but_not_below():
    for period in range(1, 70):
        for pattern in ([f"w{i}" for i in range(period)], ["a"] * (period - 1) + ["b"]):
            for num_missing in (0, 1):
                words = ["x", *(pattern * 6)[: max(6, 4 * period) - num_missing], "y"]
                (actual,) = periodic_runs._find_runs_in_batch(
                    pa.array([" ".join(words)]), RunThresholds()
                ).to_pylist()
                assert [tuple(run.values())[:3] for run in actual] == reference_runs(
                    words
                )


def test_run_summaries_match_brute_force(spark):
    rng = random.Random(1)
    separators = [" ", " ", "  ", "\r\n", "\t", "\v \f"]
    texts = [
        "".join(
            rng.choice(separators) + word
            for word in generate_nested_repeats(rng) + generate_nested_repeats(rng)
        )
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        " \n",
        "a a a a a a b b b b b b ",
        "\ufeff\0 \xa0 " * 5,
        generate_text(1, 300),
    ]
    summary_df = describe_runs(create_documents_df(spark, texts).coalesce(2))
    assert {dtype for name, dtype in summary_df.dtypes if "sha256" not in name} == {
        "bigint"
    }
    assert collect_sorted_tuples(summary_df) == [
        (doc_id, *reference_run_summary(split(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_collapse_runs_preserves_whitespace_in_remaining_text(spark):
    texts = ["Née:\n\n" + "go 😀\non " * 4 + "go\n\tThe end.\n", "no no no no no", None]
    assert collect_sorted_tuples(
        collapse_runs(create_documents_df(spark, texts).coalesce(1))
    ) == [
        (0, "Née:\n\ngo 😀\non\n\tThe end.\n"),
        (1, "no no no no no"),
        (2, None),
    ]


def test_finds_runs_in_long_texts_without_truncation(spark):
    passage = " ".join(f"w{i}" for i in range(50_001))
    runs_df = find_runs(
        create_documents_df(
            spark, [f"{passage} " * 5, passage + " ha" * 300_000]
        ).coalesce(1)
    )
    runs = collect_sorted_tuples(
        runs_df.selectExpr("doc_id", "inline(runs)").drop("repeats")
    )
    assert runs == [(0, 0, 250_005, 50_001), (1, 50_001, 300_000, 1)]


def test_edge_cases_pass_through_without_shuffle(odd_docs, no_docs):
    collapsed_df = collapse_runs(odd_docs.withColumn("runs", odd_docs["key"]))
    assert (
        "Exchange" not in get_executed_plan(collapsed_df)
        and get_executed_plan(collapsed_df).count("EvalPython") == 1
    )
    assert collect_sorted_tuples(collapsed_df.drop("runs")) == collect_sorted_tuples(
        odd_docs
    )
    assert collect_sorted_tuples(collapsed_df, "runs") == [("mine",)] * len(
        make_edge_case_rows()
    )
    assert describe_runs(no_docs).isEmpty()


def test_rejects_min_periods_below_three():
    with pytest.raises(ValueError, match="three periods"):
        RunThresholds(min_periods=2)
