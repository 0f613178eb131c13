"""Tests for sequence packing: optimal bucket bounds, batch token budgets and tokenization round trips."""

from __future__ import annotations

import base64
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    reference_encoding,
    generate_text,
)
from tests.support import frame, collect_sorted_tuples
from touchmark.llm.packing import (
    Batching,
    Tokenizer,
    optimal_bucket_bounds,
    pack_documents,
    build_padded_batches,
)
from touchmark.llm.queries import length_bucket_batches, read_table

# Byte-level vocabulary: one token per byte value.
BYTE_TOKENIZER = Tokenizer(
    b"".join(
        b"%s %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
)


def compute_total_padding(histogram: dict[int, int], bounds) -> int:
    return sum(
        count * (min(b for b in bounds if b >= length) - length)
        for length, count in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, num_buckets):
    bounds = optimal_bucket_bounds(histogram, num_buckets)
    candidates = (
        [*inner, max(histogram)]
        for size in range(num_buckets)
        for inner in combinations(histogram, size)
    )
    assert bounds == sorted(set(bounds)) and len(bounds) <= num_buckets
    assert compute_total_padding(histogram, bounds) == min(
        compute_total_padding(histogram, candidate) for candidate in candidates
    )


def token_ids(spark, texts: list[str]) -> list[list[int]]:
    encoded_df = (
        create_documents_df(spark, texts)
        .coalesce(1)
        .select(Tokenizer.load().token_ids("text"))
    )
    return encoded_df.toArrow()[0].to_pylist()


def test_long_text_token_ids_match_reference_encoding(spark):
    encoding = reference_encoding()
    words = generate_text(1, 9000, "south").replace(".", "").split()
    texts = [
        generate_text(1, 9000, "south").replace(". ", "'s  \n\n ") + "<|endoftext|>",
        "7" * 30_001,
    ]
    texts += [separator.join(words) for separator in ("\r\n", "\t", ",", "\u3000", "")]
    texts += [
        "a" + "\n" * length + suffix
        for length in (*range(4094, 4100), 8193, 8194)
        for suffix in ("", "b", " b")
    ]
    assert token_ids(spark, texts) == [
        [*encoding.encode_ordinary(text), encoding.n_vocab] for text in texts
    ]


def test_whitespace_exceeding_regex_limit_is_encoded_as_one_piece(spark):
    pieces = ["one", "\n\n\n \t" * 300_000, " two"]
    unsplit_encoding = reference_encoding(r"[\s\S]+")
    expected = [
        token for piece in pieces for token in unsplit_encoding.encode_ordinary(piece)
    ]
    assert token_ids(spark, ["".join(pieces)]) == [
        [*expected, unsplit_encoding.n_vocab]
    ]


def test_sample_sequences_and_buckets_match_reference(spark, sample):
    encoding = reference_encoding()
    max_length = Batching().max_length
    docs = collect_sorted_tuples(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    token_counts = {
        doc_id: len(encoding.encode_ordinary(text)) + 1 for doc_id, text in docs
    }
    sequences = [
        (doc_id, start, min(size - start, max_length))
        for doc_id, size in token_counts.items()
        for start in range(0, size, max_length)
    ]
    lengths = sorted(length for *_, length in sequences)
    # Dynamic programming: track the minimum padded size of all sequences up to each length, adding a bucket per pass.
    min_sizes, cum_counts = {0: 0}, {0: 0} | {
        length: rank for rank, length in enumerate(lengths, 1)
    }
    for _ in range(Batching().buckets):
        min_sizes = {
            high: min(
                size + high * (cum_counts[high] - cum_counts[low])
                for low, size in min_sizes.items()
                if low <= high
            )
            for high in cum_counts
        }
    rows = collect_sorted_tuples(
        length_bucket_batches(spark, sample),
        "doc_id",
        "token_start",
        "n_tokens",
        "padded_length",
    )
    assert [row[:3] for row in rows] == sequences and sum(
        row[3] for row in rows
    ) == min_sizes[lengths[-1]]


def test_sample_batches_fill_token_budget_with_low_padding(spark, sample):
    sequences_pdf = frame(length_bucket_batches(spark, sample))
    token_budget = Batching().token_budget
    assert (
        sequences_pdf.doc_id.nunique() == 1000
        and (sequences_pdf.n_tokens <= sequences_pdf.padded_length).all()
    )
    assert sequences_pdf.n_tokens.sum() > 0.9 * sequences_pdf.padded_length.sum()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sequences_pdf.groupby("batch_id").slot
    )
    batches_pdf = (
        sequences_pdf.groupby(["batch_id", "bucket", "padded_length"])
        .size()
        .reset_index(name="rows")
    )
    assert (
        list(batches_pdf.batch_id) == list(range(len(batches_pdf)))
        and batches_pdf.bucket.nunique() == 16
    )
    assert (batches_pdf.rows * batches_pdf.padded_length <= token_budget).all()
    assert (batches_pdf.rows == token_budget // batches_pdf.padded_length)[
        batches_pdf.duplicated("bucket", keep="last")
    ].all()


def test_texts_round_trip_through_padded_batches(spark):
    texts = [generate_text(seed, seed, "east") for seed in range(30)]
    batching = Batching(max_length=64, buckets=3, token_budget=200)
    sequences_df = pack_documents(
        create_documents_df(spark, texts).coalesce(1),
        BYTE_TOKENIZER,
        batching,
        with_tokens=True,
    )
    batches = {
        row.batch_id: row
        for row in build_padded_batches(sequences_df, BYTE_TOKENIZER.end_id).collect()
    }
    restored_tokens = [[] for _ in texts]
    for doc_id, _, batch_id, slot in collect_sorted_tuples(
        sequences_df, "doc_id", "token_start", "batch_id", "slot"
    ):
        assert len(batches[batch_id].input_ids[slot]) == batches[batch_id].padded_length
        restored_tokens[doc_id] += batches[batch_id].input_ids[slot][
            : batches[batch_id].lengths[slot]
        ]
    assert restored_tokens == [[*text.encode(), 256] for text in texts]
    repacked_df = pack_documents(
        create_documents_df(spark, texts).repartition(3), BYTE_TOKENIZER, batching
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(
        sequences_df.drop("token_ids")
    )


def test_packing_edge_cases_preserves_all_tokens(odd_docs, no_docs):
    sequences_pdf = frame(pack_documents(odd_docs, BYTE_TOKENIZER))
    assert sequences_pdf.n_tokens.sum() == sum(
        len((text or "").encode()) + 1 for _, text, *_ in make_edge_case_rows()
    )
    assert (sequences_pdf.token_start == 0).sum() == len(
        make_edge_case_rows()
    ) and not sequences_pdf.duplicated(["batch_id", "slot"]).any()
    assert pack_documents(no_docs, BYTE_TOKENIZER).isEmpty()


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="token budget"):
        Batching(max_length=100, token_budget=99)
