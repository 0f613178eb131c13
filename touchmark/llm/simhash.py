"""Near-duplicate detection using SimHash and deletion-variant signatures.

Fingerprints within Hamming distance k are split into only k // 2 + 1 segments, so some segment differs
in at most one bit. Each segment is indexed as is and once per bit with that bit as a wildcard. An
equi-join on these variants finds every such pair, and the full Hamming distance verifies it. See
Charikar (2002) for the fingerprint and Zhang et al., "HmSearch" (2013), for the signatures.

Only distinct fingerprints are searched, so a group of exact duplicates costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchmark.llm.batches import map_texts
from touchmark.llm.frames import (
    join_skewed_groups,
    document_key,
    unique_column_name,
    keep_representatives,
    stash,
)
from touchmark.llm.numeric import union_components
from touchmark.llm.words import Words
from touchmark.operators.components import connected_components
from touchmark.scratch import pin

_BITS = 64
_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed long.

    Words are split on ASCII whitespace and A to Z are lowercased. A bit is set if it is set in the
    XXH64 of over half of the shingles, duplicates included. A text with fewer words than a shingle is
    treated as one shingle; a null or blank text has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        text,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, its ``fingerprint`` and the smallest id in its group as ``component_id``.

    Groups are the connected components formed by linking fingerprints at most ``max_distance`` bits apart.
    Null and blank texts share the fingerprint 0, which is matched like any other. Ids may be of any
    orderable type, duplicated or null; ``component_id`` is null only if all ids in the group are.
    Other columns are dropped. Empty input returns no rows.
    """
    fingerprints = pin(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = pin(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = find_similar_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    roots = connected_components(edges.mapInArrow(_spanning_edges, edges.schema))
    with_roots = pin(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = pin(
        with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("size")
        )
    )
    labels = pin(
        join_skewed_groups(with_roots, components, "root", "size").select(
            "fingerprint", "copies", "component_id"
        )
    )
    labelled = join_skewed_groups(fingerprints, labels, "fingerprint", "copies")
    return labelled.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group of ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with null ids ranked last. Ties on id are broken by row
    content, so a duplicated row is kept once. Selection uses only ids and fingerprints, and
    duplicates are removed by key, so the retained texts are not shuffled.
    """
    key_col = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    return keep_representatives(
        keyed,
        near_duplicate_groups(keyed, shingle_words, max_distance, key_col, text_col),
        key_col,
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 2048
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once, as ``one`` and ``other``.

    To handle skew, the variants of a segment shared by more than ``block_rows`` fingerprints are salted into
    a grid of blocks of about that size. The comparisons stay the same but are spread over many tasks.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"The distance must be from 0 to {_BITS - 1} bits")
    num_segments = max_distance // 2 + 1
    segments = [
        range(low, high)
        for low, high in pairwise(
            _BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    masks = [_long_literal(sum(1 << bit for bit in segment)) for segment in segments]
    wildcards = [
        F.array(_long_literal(0), *(_long_literal(1 << bit) for bit in segment))
        for segment in segments
    ]
    layout = F.array(
        *(
            F.struct(mask.alias("mask"), bits.alias("wildcards"))
            for mask, bits in zip(masks, wildcards)
        )
    )
    segmented = fingerprints.select("fingerprint", F.inline(layout)).withColumn(
        "segment", F.expr("fingerprint & mask")
    )

    def explode_variants(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("wildcard", F.explode("wildcards"))
        return exploded.withColumn(
            "variant", F.expr("xxhash64(mask, wildcard, segment & ~wildcard)")
        )

    hot_segments = (
        segmented.groupBy("mask", "segment").count().filter(F.col("count") > block_rows)
    )
    hot_segments = hot_segments.withColumn(
        "wildcards", F.map_from_entries(layout)[F.col("mask")]
    )
    block_counts = stash(
        explode_variants(hot_segments)
        .groupBy("variant")
        .agg(F.ceil(F.max("count") / block_rows).alias("blocks"))
    )
    index = (
        explode_variants(segmented)
        .join(block_counts, "variant", "left")
        .fillna({"blocks": 1})
    )
    index = index.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    index = index.withColumn(
        "opposite", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    # A wildcard variant joins an unset bit to a set bit. Identical segments join on the variant without a wildcard.
    bit_unset_df = index.filter("fingerprint & wildcard = 0").selectExpr(
        "xxhash64(variant, own, opposite) AS cell", "fingerprint AS one"
    )
    bit_set_df = index.filter("fingerprint & wildcard = wildcard").selectExpr(
        "xxhash64(variant, opposite, own) AS cell", "fingerprint AS other", "mask"
    )
    differing_bits = F.expr("one ^ other")
    first_matching_mask = F.coalesce(
        *(
            F.when(F.bit_count(differing_bits.bitwiseAND(mask)) <= 1, mask)
            for mask in masks
        )
    )
    is_canonical_pair = (F.col("mask") == first_matching_mask) & F.expr(
        "(one ^ other) & mask != 0 OR one < other"
    )
    return (
        bit_unset_df.join(bit_set_df, "cell")
        .filter((F.bit_count(differing_bits) <= max_distance) & is_canonical_pair)
        .select("one", "other")
    )


def _long_literal(bits: int) -> Column:
    return F.lit(int(np.uint64(bits).view(np.int64))).cast("long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts)
    first, last = words.windows(shingle_words)
    joined = words.joined
    bounds = zip(memoryview(words.starts[first]), memoryview(words.ends[last]))
    hashes = np.fromiter(
        (xxh64_intdigest(joined[start:end], _SEED) for start, end in bounds),
        "<u8",
        len(first),
    )
    text_indices = words.owners[first]
    # A 256-bin histogram per byte and text takes eight passes over the hashes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of edges to one star graph per component, to avoid storing every pair in a dense group."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = union_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_leaf], nodes[roots[is_leaf]]], names=batch.schema.names
        )
