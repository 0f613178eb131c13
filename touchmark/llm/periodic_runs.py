"""Detect periodic runs (consecutive repetitions of a word sequence) using a dictionary of basic factors.

The dictionary assigns an id to every factor (word n-gram) of length 1, 2, 4, ..., deriving each level from
pairs of ids at the previous level (Karp, Miller and Rosenberg, 1972). For a run of period q, let L be the
power of two with L / 2 < q <= L. A factor of L words in the run covers a full period, so its next
occurrence is exactly q words later. Its occurrences within 2L words therefore form an arithmetic
progression, which makes q a candidate period (Crochemore et al., "New simple efficient algorithms computing
powers and runs in strings", 2014). Candidates at adjacent positions merge into the full run. Each period
matches only one factor length, so no run is reported twice.

Factor ids are ranks rather than hashes, so results are exact. A unique factor cannot be part of a longer
repeated one, so ordinary prose is pruned from the dictionary after two or three levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import map_texts, make_struct_array
from touchmark.llm.frames import unique_column_name
from touchmark.llm.numeric import run_starts, radix_argsort
from touchmark.llm.spans import replace_spans
from touchmark.llm.words import Words

_RUNS_SCHEMA = "array<struct<first_word: long, length: long, period: long, repeats: struct<start: int, end: int>>>"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: at least ``min_words`` words and ``min_periods`` full periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self) -> None:
        if self.min_periods < 3:
            raise ValueError(
                "Basic factors find all runs only if these have at least three periods"
            )


def find_runs(
    docs: DataFrame,
    rule: RunThresholds = RunThresholds(),
    text_col: str = "text",
    output_col: str = "runs",
) -> DataFrame:
    """Add ``output_col``, an array of each text's periodic runs sorted by first word and then by period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal word sequence: its smallest
    ``period`` does not extend to the word on either side. Each run also has a zero-based ``first_word``, a
    ``length`` in words, and ``repeats``, the character span from the end of its first period to the end of the
    run. Runs may overlap and nest.

    Null or blank texts have no runs. Texts are never truncated, and memory use is linear in their length.
    Rows are processed independently, without a shuffle. Empty input returns no rows.
    """
    return docs.withColumn(
        output_col,
        map_texts(
            text_col, lambda: partial(_find_runs_in_batch, rule=rule), _RUNS_SCHEMA
        ),
    )


def remove_repeats(text: Column, runs: Column) -> Column:
    """Remove the words after the first period of each run, leaving the rest of ``text`` unchanged."""
    return replace_spans(text, F.sort_array(runs["repeats"]), "")


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def collapse_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds(), text_col: str = "text"
) -> DataFrame:
    """Collapse each run detected by ``find_runs`` to its first period. All rows are kept; null texts stay null."""
    runs_col = unique_column_name(docs, "runs")
    with_runs = find_runs(docs, rule, text_col, runs_col)
    return with_runs.withColumn(
        text_col, remove_repeats(F.col(text_col), F.col(runs_col))
    ).drop(runs_col)


def _find_runs_in_batch(texts: pa.Array, rule: RunThresholds) -> pa.Array:
    words = Words(texts, fold_case=False)
    runs_by_level = [
        _merge_candidate_runs(*_find_candidate_runs(size, positions, gaps, rule))
        for size, positions, gaps in _basic_factors(words)
    ]
    runs = np.hstack([np.zeros((3, 0), np.int64), *runs_by_level])
    runs = runs[:, runs[1] >= np.maximum(rule.min_words, rule.min_periods * runs[2])]
    first, length, period = runs[:, np.lexsort([runs[2], runs[0]])]
    _, start = words.code_points(first, first + period - 1)
    _, end = words.code_points(first, first + length - 1)
    repeats = make_struct_array(start=start.astype(np.int32), end=end.astype(np.int32))
    text_indices = words.owners[first]
    run_structs = make_struct_array(
        first_word=first - words.firsts[text_indices],
        length=length,
        period=period,
        repeats=repeats,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), run_structs
    )


def _basic_factors(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(size, positions, gaps)`` for the dictionary's factors of each power-of-two size.

    ``gaps`` holds, for each word position, the distance to the factor's next occurrence, or 0 if there is none.
    Factor ids are scoped to a single text, so factors never cross text boundaries.
    """
    num_words = len(words.owners)
    size, positions, sort_keys = (
        1,
        np.arange(num_words),
        [words.owners, words.numbers()],
    )
    while len(positions):
        order = radix_argsort(sort_keys)
        sorted_positions = positions[order]
        is_first = run_starts([key[order] for key in sort_keys])
        is_last = np.roll(is_first, -1)
        gaps = np.zeros(num_words, np.int64)
        gaps[sorted_positions] = (
            np.roll(sorted_positions, -1) - sorted_positions
        ) * ~is_last
        yield size, positions, gaps

        factor_ids = np.zeros(num_words + size, np.int64)
        factor_ids[sorted_positions] = np.cumsum(is_first) * ~(is_first & is_last)
        positions = positions[
            (factor_ids[positions] > 0) & (factor_ids[positions + size] > 0)
        ]
        positions = positions[words.owners[positions] == words.owners[positions + size]]
        size, sort_keys = 2 * size, [
            factor_ids[positions],
            factor_ids[positions + size],
        ]


def _find_candidate_runs(
    size: int, positions: np.ndarray, gaps: np.ndarray, rule: RunThresholds
) -> tuple[np.ndarray, ...]:
    """Return the start, step and end of each arithmetic progression whose step is in ``(size / 2, size]``.

    Within ``2 * size`` words, a four-period run has three occurrences of its first factor; a three-period run has two.
    """
    starts = positions[(size // 2 < gaps[positions]) & (gaps[positions] <= size)]
    if rule.min_periods < 4:
        return starts, gaps[starts], starts + gaps[starts] + size
    starts = starts[gaps[starts + gaps[starts]] == gaps[starts]]
    return starts, gaps[starts], starts + 2 * gaps[starts] + size


def _merge_candidate_runs(
    starts: np.ndarray, periods: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge same-period candidates at consecutive positions and return each run's first word, length and period."""
    is_first = run_starts([starts - np.arange(len(starts)), periods])
    return np.stack(
        [
            starts[is_first],
            ends[np.roll(is_first, -1)] - starts[is_first],
            periods[is_first],
        ]
    )
