"""Benchmark decontamination using a broadcast hash index of the benchmark's word n-grams.

Every n-gram in every document is hashed and looked up in the index. Candidate matches are then
verified against the benchmark text, so hash collisions never cause false positives. The corpus
is not shuffled.

Words are runs of digits, lowercased ASCII letters and non-ASCII characters, so matching ignores
ASCII case, punctuation and line breaks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import broadcast_model, map_texts, make_struct_array
from touchmark.llm.frames import (
    join_sparse_matches,
    digest,
    unique_column_name,
    stash,
    sanitize_text,
)
from touchmark.llm.spans import bind, replace_spans, prefix_scan
from touchmark.llm.words import GOLDEN_GAMMA, Words
from touchmark.operators.joins import union_by_name

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# The marker is tokenized as a word, so the words around a redacted span cannot form a new matching n-gram.
CUT_MARKER = "[…]"

_SPAN_SCHEMA = "struct<start: int, end: int, first_word: int, end_word: int>"
_HITS_SCHEMA = (
    f"struct<n_words: long, spans: array<{_SPAN_SCHEMA}>, items: array<string>>"
)


class BenchmarkNgramIndex:
    """Hash index over benchmark n-grams that stores the text and source item of each n-gram."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int) -> None:
        self._ids = [item_id for item_id, _ in items]
        words = Words(
            pa.array([text for _, text in items], pa.large_string()), SEPARATORS
        )
        first, last = words.windows(window_words)
        self._lengths = set(np.unique(last - first + 1).tolist())
        hashes = np.zeros(len(first), np.uint64)
        for length, ngram_hashes in self._rolling_hashes(words):
            length_mask = last - first + 1 == length
            hashes[length_mask] = ngram_hashes[first[length_mask]]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._joined = words.joined
        self._entries = np.stack(
            [words.starts[first], words.ends[last], words.owners[first]],
            1,
            dtype=np.int32,
        )[order]
        # Prefilter: a sparse table of hash prefixes rejects most n-grams with a single lookup.
        prefix_bits = max(20, (8 * len(hashes)).bit_length())
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def mark(
        self, words: Words, hit_mask: np.ndarray, matches: list[set[frozenset]]
    ) -> None:
        """Set ``hit_mask`` for words in matching n-grams and add the matched item IDs to each text's ``matches``."""
        lookup_items = cache(self._items_with)
        for length, hashes in self._rolling_hashes(words):
            first = np.flatnonzero(
                self._occupied[(hashes >> self._shift).view(np.int64)]
            )
            first = first[words.owners[first] == words.owners[first + length - 1]]
            low, high = (
                np.searchsorted(self._hashes, hashes[first], side)
                for side in ("left", "right")
            )
            columns = (
                first,
                words.owners[first],
                words.starts[first],
                words.ends[first + length - 1],
                low,
                high,
            )
            for word_idx, text_idx, start, end, *bounds in zip(
                *(memoryview(column[low < high]) for column in columns)
            ):
                if item_ids := lookup_items(words.joined[start:end], *bounds):
                    hit_mask[word_idx : word_idx + length] = True
                    matches[text_idx].add(item_ids)

    def _rolling_hashes(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed n-gram length with the hashes of the n-grams starting at each word."""
        word_hashes = hashes = words.hashes()
        for length in range(1, max(self._lengths, default=0) + 1):
            if length > 1:
                hashes = (hashes[:-1] ^ word_hashes[length - 1 :]) * GOLDEN_GAMMA
            if length in self._lengths:
                yield length, hashes

    def _items_with(self, ngram: bytes, low: int, high: int) -> frozenset:
        entries = self._entries[low:high].tolist()
        return frozenset(
            self._ids[item_idx]
            for start, end, item_idx in entries
            if self._joined[start:end] == ngram
        )


def scan(parts: Sequence[BenchmarkNgramIndex], texts: pa.Array) -> pa.Array:
    """Return the word count, matched spans and matched benchmark item IDs for each text."""
    words = Words(texts, SEPARATORS)
    hit_mask = np.zeros(len(words.owners), bool)
    matches: list[set[frozenset]] = [set() for _ in range(len(texts))]
    for ngram_index in parts:
        ngram_index.mark(words, hit_mask, matches)
    item_ids = [sorted(set().union(*text_matches) - {None}) for text_matches in matches]
    return make_struct_array(
        n_words=words.counts,
        spans=_find_hit_spans(words, hit_mask),
        items=pa.array(item_ids, pa.list_(pa.string())),
    )


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    into: str = "hits",
    broadcast_bytes: int = 16 << 20,
    parts_per_scan: int = 4,
) -> DataFrame:
    """Add a struct column ``into`` with each text's ``n_words``, ``n_hit``, matched ``spans`` and sorted ``items``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window_words`` words is
    indexed as a single n-gram, and an item with no words is ignored. Rows sharing an ID count as one item.
    Items with a null ID still match but are omitted from ``items``. A span is a maximal run of matched words.
    Null documents have no words, and long documents are never truncated. Rows are evaluated independently.
    An empty benchmark produces no hits, and empty input produces no rows.

    Each broadcast index covers at most ``broadcast_bytes`` of benchmark text, or one oversized item, and uses
    about seven times that much memory. Each corpus scan applies ``parts_per_scan`` indexes. Larger benchmarks
    require additional scans, which materialize only their hits. These settings do not affect the result.
    """
    key_col, hits_col, prior_col = (
        unique_column_name(docs, f"{into}_{name}")
        for name in ("key", "found", "earlier")
    )
    keyed_df = docs.withColumn(key_col, digest(text_col))
    chunks = _chunk_benchmark(benchmark, broadcast_bytes)
    index_loaders = (
        broadcast_model(docs.sparkSession, BenchmarkNgramIndex(items, window_words))
        for items in chunks
    )
    hits = _scan_text_column(text_col, list(islice(index_loaders, parts_per_scan)))
    partial_dfs = []
    while next_loaders := list(islice(index_loaders, parts_per_scan)):
        partial_dfs.append(
            stash(
                keyed_df.select(key_col, hits.alias(prior_col))
                .filter(F.size(f"{prior_col}.spans") > 0)
                .distinct()
            )
        )
        hits = _scan_text_column(text_col, next_loaders)
    if partial_dfs:
        prior_hits_df = stash(
            union_by_name(*partial_dfs)
            .groupBy(key_col)
            .agg(F.collect_list(prior_col).alias(prior_col))
        )
        scanned_df = join_sparse_matches(keyed_df, prior_hits_df, key_col).withColumn(
            hits_col, hits
        )
        scanned_df = scanned_df.withColumn(
            hits_col, _merged(F.col(hits_col), F.col(prior_col))
        ).drop(key_col, prior_col)
    else:
        scanned_df = docs.withColumn(hits_col, hits)
    n_hit = F.aggregate(
        f"{hits_col}.spans",
        F.lit(0),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return scanned_df.withColumn(
        into, F.col(hits_col).withField("n_hit", n_hit.cast("long"))
    ).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which ``with_benchmark_hits`` finds a match, leaving the other rows unchanged."""
    hits_col = unique_column_name(docs, "hits")
    return (
        with_benchmark_hits(docs, benchmark, window_words, text_col, hits_col)
        .filter(F.size(f"{hits_col}.spans") == 0)
        .drop(hits_col)
    )


def redact_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span found by ``with_benchmark_hits`` with ``CUT_MARKER``, preserving all rows and null texts."""
    hits_col = unique_column_name(docs, "hits")
    redacted = replace_spans(F.col(text_col), F.col(hits_col)["spans"], CUT_MARKER)
    return (
        with_benchmark_hits(docs, benchmark, window_words, text_col, hits_col)
        .withColumn(text_col, redacted)
        .drop(hits_col)
    )


def _scan_text_column(
    text_col: str, parts: list[Callable[[], BenchmarkNgramIndex]]
) -> Column:
    return map_texts(
        text_col,
        lambda: partial(scan, [load_index() for load_index in parts]),
        _HITS_SCHEMA,
    )


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield benchmark items in size-bounded chunks. Always yields at least one chunk, which may be empty."""
    items, chunk_bytes = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text")
    ).toLocalIterator():
        item_bytes = len(f"{item_id} {text}".encode())
        if items and chunk_bytes + item_bytes > max_bytes:
            yield items
            items, chunk_bytes = [], 0
        items.append((item_id, text))
        chunk_bytes += item_bytes
    yield items


def _find_hit_spans(words: Words, hit_mask: np.ndarray) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    hit_indices = np.flatnonzero(hit_mask)
    gapped_indices = hit_indices + words.owners[hit_indices]
    first = hit_indices[np.diff(gapped_indices, prepend=-2) != 1]
    last = hit_indices[np.diff(gapped_indices, append=-2) != 1]
    text_indices = words.owners[first]
    start, end = words.code_points(first, last)
    word_offsets = words.firsts[text_indices]
    spans = make_struct_array(
        start=start,
        end=end,
        first_word=first - word_offsets,
        end_word=last + 1 - word_offsets,
    )
    span_type = pa.struct([(field.name, pa.int32()) for field in spans.type])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.counts) + 1)),
        spans.cast(span_type),
    )


def _merged(latest_hits: Column, prior_hits: Column) -> Column:
    """Merge the final scan's hits with the array of hits from prior scans, if any."""
    all_hits = F.array_append(prior_hits, latest_hits)
    spans = bind(F.sort_array(F.flatten(all_hits["spans"])), _joined)
    items = F.sort_array(F.array_distinct(F.flatten(all_hits["items"])))
    return F.when(prior_hits.isNull(), latest_hits).otherwise(
        latest_hits.withField("spans", spans).withField("items", items)
    )


def _joined(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge_spans(max_ends: Column) -> Column:
        def build_span(start_idx: Column, end_idx: Column) -> Column:
            return (
                spans[start_idx]
                .withField("end", max_ends["end"][end_idx])
                .withField("end_word", max_ends["word"][end_idx])
            )

        def merge_groups(boundaries: Column) -> Column:
            return F.zip_with(
                F.array_prepend(boundaries, 0),
                F.array_append(boundaries, F.size(spans)),
                build_span,
            )

        indices = F.sequence(F.lit(0), F.size(spans) - 1)
        return bind(
            F.filter(
                indices,
                lambda i: (i > 0) & (spans[i]["first_word"] > max_ends["word"][i]),
            ),
            merge_groups,
        )

    max_end_cols = prefix_scan(spans["end"], F.greatest).alias("end"), prefix_scan(
        spans["end_word"], F.greatest
    ).alias("word")
    return bind(F.struct(*max_end_cols), merge_spans)
