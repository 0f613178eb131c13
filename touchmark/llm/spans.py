"""Find and replace text spans using only built-in functions.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive) as zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 512


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running sums or maxima of an array of non-negative integers.

    Appending copies the array, so the scan runs block by block to keep long arrays cheap.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            initial_values,
            lambda block, initial: F.slice(scan(block, initial), 2, _BLOCK_SIZE),
        )
        return F.array_prepend(F.flatten(scanned), 0)

    return bind(bind(values, split_into_blocks), scan_blocks)


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the span and ``value`` of ``group``, plus the ``match_start``, for each leftmost, non-overlapping match.

    The capture group must end where the match ends.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        start = end - F.length(value)
        match_start = end - F.length(match)
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
            match_start.alias("match_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        spans = F.zip_with(
            matches, F.slice(end_offsets, 2, F.size(matches)), build_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each set of overlapping ``spans`` in ``text`` with one ``replacement``. Spans must be sorted by start."""

    def rebuild_text(utf32_bytes: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading U+FEFF as a byte order mark, so prepend a BOM to keep the slice intact.
            with_bom = F.concat(
                F.lit(b"\0\0\xfe\xff"),
                F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, prev_end: Column) -> Column:
            return F.when(span.isNull(), slice_text(prev_end, F.length(text))).when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(replacement)),
            )

        return F.array_join(
            F.zip_with(spans, prefix_scan(spans["end"], F.greatest), build_segment), ""
        )

    text = F.make_valid_utf8(text)
    return F.when(
        F.size(spans) > 0, bind(F.encode(text, "UTF-32"), rebuild_text)
    ).otherwise(text)
