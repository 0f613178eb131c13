"""Measure the link recall of the cell index against a brute-force search for a set of query rows.

Recall depends on both the data and the index, so measure it before relying on a ``probes`` setting.
Within each scope, queries and rows are split into blocks. Each pair of query block and row block runs as
its own task and returns a single count. The cost is the number of queries times the number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.frames import join_skewed_groups, digest
from touchmark.llm.vectors.cells import MAX_DOT_PRODUCTS, to_unit_vectors
from touchmark.llm.vectors.duplicates import scope_and_vector
from touchmark.operators.joins import union_by_name
from touchmark.scratch import pin


def link_recall(
    rows: DataFrame,
    groups: DataFrame,
    is_query: Column,
    min_cosine: float = 0.93,
    scope_col: str | None = None,
    vector_col: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """Return one summary row with ``n_queries``, brute-force ``exact_links``, ``found_links`` and ``recall``.

    ``groups`` must be the output of ``similar_vector_groups`` for ``rows`` with the same threshold and scope.
    ``is_query`` is a predicate on the id column that both DataFrames share. Rows that cannot be linked there
    have no links here either, and duplicate rows are counted individually. Recall is 1 if no query has a
    link, including for empty input. ``block_rows`` limits the work per task and does not affect the counts.
    """
    keyed = rows.select(
        is_query.alias("is_query"), *scope_and_vector(scope_col, vector_col)
    )
    counts = F.count("*").alias("copies"), F.count_if("is_query").alias("queries")
    distinct = pin(
        keyed.filter(F.isnotnull("vector")).groupBy("scope", "vector").agg(*counts)
    )
    tiles = _tiles(distinct, block_rows).groupBy("scope", "query_block", "row_block")
    stats = union_by_name(
        tiles.applyInArrow(
            lambda tile: _count_tile_neighbours(tile, min_cosine), "exact_links long"
        ),
        distinct.selectExpr("queries * (copies - 1) AS exact_links"),
        groups.filter(is_query).selectExpr("1L AS n_queries", "n_links AS found_links"),
    )
    totals = stats.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_queries", "exact_links", "found_links")
        )
    )
    return totals.withColumn(
        "recall", F.coalesce(F.try_divide("found_links", "exact_links"), F.lit(1.0))
    )


def _tiles(distinct: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each query vector across all row blocks, and each vector across all query blocks."""
    sizes = pin(
        distinct.groupBy("scope").agg(
            F.count("*").alias("size"), F.expr("count_if(queries > 0) AS asking")
        )
    )
    sized = (
        join_skewed_groups(distinct, sizes, "scope", "size")
        .filter("asking > 0")
        .withColumn("digest", digest("vector"))
    )
    n_blocks = {
        "query_block": F.ceil(F.col("asking") / block_rows),
        "row_block": F.ceil(F.col("size") / block_rows),
    }

    def replicate(weight_col: str, block_col: str, other_col: str) -> DataFrame:
        block = F.pmod("digest.low", n_blocks[block_col])
        other = F.explode(F.sequence(F.lit(0), n_blocks[other_col] - 1))
        return sized.filter(F.col(weight_col) > 0).select(
            "scope",
            "vector",
            "digest.*",
            weight_col,
            block.alias(block_col),
            other.alias(other_col),
        )

    return union_by_name(
        replicate("queries", "query_block", "row_block"),
        replicate("copies", "row_block", "query_block"),
    )


def _count_tile_neighbours(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count the links from a tile's queries to rows with a different vector, computing dot products in batches."""
    queries, rows = (
        tile.filter(tile[weight_col].is_valid()) for weight_col in ("queries", "copies")
    )
    query_vecs, row_vecs = (
        to_unit_vectors(side["vector"].combine_chunks(), len(tile["vector"][0]))
        for side in (queries, rows)
    )
    n_links = 0
    batch_size = MAX_DOT_PRODUCTS // (len(rows) + 1) + 1
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        differs = np.logical_or(
            *(
                batch[half].to_numpy()[:, None] != rows[half].to_numpy()
                for half in ("high", "low")
            )
        )
        is_linked = (
            query_vecs[start : start + batch_size] @ row_vecs.T >= min_cosine
        ) & differs
        n_links += int(
            batch["queries"].to_numpy() @ (is_linked @ rows["copies"].to_numpy())
        )
    return pa.table({"exact_links": [n_links]})
