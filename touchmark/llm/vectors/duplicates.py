"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Based on Abbas et al., "SemDeDup" (2023), with vectors near a boundary assigned to multiple cells.
Three optimizations keep large duplicate groups cheap. Identical vectors are deduplicated and weighted by
their count. Vectors in a cell's core are linked without being compared. Skewed cells are split into
blocks, and each pair of blocks forms a *tile* that runs as its own task. Instead of emitting every pair,
a tile returns each vector's link count and star-shaped edges that preserve its connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import broadcast_model
from touchmark.llm.frames import (
    join_skewed_groups,
    digest,
    unique_column_name,
    keep_representatives,
    stash,
)
from touchmark.llm.numeric import union_components
from touchmark.llm.vectors.cells import (
    CELL_ASSIGNMENT_SCHEMA,
    MAX_DOT_PRODUCTS,
    CellIndex,
    fit_cells,
    to_unit_vectors,
)
from touchmark.llm.vectors.matrices import is_finite, map_vectors, to_matrix
from touchmark.operators.components import connected_components
from touchmark.operators.joins import union_by_name
from touchmark.scratch import pin


def similar_vector_groups(
    rows: DataFrame,
    min_cosine: float = 0.93,
    scope_col: str | None = None,
    index: CellIndex = CellIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a cell and their cosine similarity, in double precision, is at least
    ``min_cosine``. ``n_links`` counts a row's direct links to other rows. Groups are the connected
    components, ``component_id`` is the smallest id in the group, and ``kept`` flags the rows with that id.
    Identical vectors always share a cell. ``CellIndex(probes=None)`` also finds every other link, and the
    default index finds nearly all of them.

    If ``scope_col`` is set, only rows with the same value in it are compared. A row has no links if that
    value is null, or if its vector is null, empty, zero or contains a null or non-finite element. Vectors
    of different lengths never link. Ids may be of any orderable type, duplicated or null. Duplicate rows
    link to each other, and ``component_id`` is null only if every id in the group is null.
    Other columns are dropped, and empty input yields no rows. ``rows`` is scanned four times.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1")
    keyed = rows.select(
        F.col(id_col).alias("id"), *scope_and_vector(scope_col, vector_col)
    )
    valid = keyed.filter(F.isnotnull("vector"))
    model = fit_cells(valid, min_cosine, index)
    get_model = broadcast_model(rows.sparkSession, model)
    digest_col = F.when(F.isnotnull("vector"), digest("scope", "vector")).alias(
        "digest"
    )
    assignment = map_vectors(
        "vector", lambda: get_model().place, CELL_ASSIGNMENT_SCHEMA
    ).alias("place")
    members = pin(
        keyed.select("id", "scope", digest_col, assignment).select(
            "id", "scope", "digest", "place.*"
        )
    )

    distinct = _deduplicate_with_counts(valid, "scope", "vector").select(
        "*", digest_col, assignment
    )
    assigned = distinct.select(_node_key(), "copies", "scope", "vector", "place.*")
    tiles = _tiles(assigned, _plan_skewed_cell_splits(members, model.block_rows))
    schema = tiles.select(
        "node", F.col("copies").alias("links"), F.col("node").alias("root")
    ).schema
    compare = partial(_compare_tile, min_cosine=min_cosine)
    tile_links = pin(
        tiles.groupBy("scope", "cell", "low", "high").applyInArrow(
            lambda tile: compare(tile), schema
        )
    )

    labelled = join_skewed_groups(
        members.filter(F.isnotnull("digest")),
        _labels(members, tile_links),
        "digest",
        "copies",
    )
    component = F.coalesce("component_id", "id")
    return union_by_name(labelled, members.filter(F.isnull("digest"))).select(
        F.col("id").alias(id_col),
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_similar_vectors(
    rows: DataFrame,
    min_cosine: float = 0.93,
    scope_col: str | None = None,
    index: CellIndex = CellIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``similar_vector_groups``.

    The row with the smallest id is kept, with null ids ordered last. Ties on id are broken by
    row content, so fully duplicated rows are kept only once.
    """
    key = unique_column_name(rows, "key")
    row_hash = F.xxhash64(scope_col or F.lit(0), vector_col)
    keyed = rows.withColumn(
        key,
        F.struct(
            F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("id"), row_hash
        ),
    )
    return keep_representatives(
        keyed,
        similar_vector_groups(keyed, min_cosine, scope_col, index, key, vector_col),
        key,
    )


def scope_and_vector(scope_col: str | None, vector_col: str) -> tuple[Column, Column]:
    """Return the ``scope`` blocking key and the ``vector`` column, which is null for rows that cannot be linked."""
    label = F.col(scope_col) if scope_col else F.lit(0)
    can_link = (
        label.isNotNull()
        & is_finite(vector_col)
        & F.exists(vector_col, lambda value: value != 0)
    )
    scope = F.struct(label.alias("label"), F.size(vector_col).alias("width"))
    return scope.alias("scope"), F.when(can_link, F.col(vector_col)).alias("vector")


def _deduplicate_with_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )


def _node_key() -> Column:
    """Build the node key of a distinct vector. Keys sort by minimum id, so a group's first node provides its id."""
    return F.struct(F.isnull("id").alias("unnamed"), "id", "digest").alias("node")


def _plan_skewed_cell_splits(members: DataFrame, block_rows: int) -> DataFrame:
    """Compute block counts for each skewed cell: ``inner`` for its ``largest_core`` and ``outer`` for the rest.

    Approximate counts are sufficient because they affect only the tiling, not the results.
    """
    exploded = members.filter(F.isnotnull("digest")).select(
        "scope", F.explode("cells").alias("cell"), "core", "digest"
    )
    cores = exploded.groupBy("scope", "cell", "core").agg(
        F.approx_count_distinct("digest.low", 0.1).alias("size")
    )
    largest = F.max(F.when(F.isnotnull("core"), F.struct("size", "core")))
    cells = cores.groupBy("scope", "cell").agg(
        F.sum("size").alias("size"), largest.alias("largest")
    )
    core_size = F.zeroifnull("largest.size")
    return stash(
        cells.filter(F.col("size") > block_rows).select(
            "scope",
            "cell",
            F.col("largest.core").alias("largest_core"),
            F.ceil(core_size / block_rows).alias("inner"),
            F.greatest(
                F.ceil((F.col("size") - core_size) / block_rows), F.lit(1)
            ).alias("outer"),
        )
    )


def _tiles(placed: DataFrame, crowded: DataFrame) -> DataFrame:
    """Replicate each vector to every (``low``, ``high``) tile that includes its block, skipping inner-inner pairs."""
    exploded = placed.withColumn("cell", F.explode("cells")).join(
        crowded, ["scope", "cell"], "left"
    )
    n_outer = F.coalesce("outer", F.lit(1))
    n_inner = F.zeroifnull("inner")
    salt = F.col("node.digest.low")
    is_inner = F.col("core") == F.col("largest_core")
    blocks = exploded.select(
        "*",
        F.when(is_inner, n_outer + F.pmod(salt, n_inner))
        .otherwise(F.pmod(salt, n_outer))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("other"),
    )
    return blocks.select(
        "scope",
        "cell",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).alias("is_high"),
        "node",
        "copies",
        "vector",
        "core",
        F.filter("cells", lambda cell: cell < F.col("cell")).alias("earlier"),
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked ``node`` with its linked row count (``links``) and component ``root`` within the tile."""
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for edges in _links(tile, min_cosine):
        np.add.at(link_counts, edges.ravel(), copies[edges[::-1]].ravel())
        roots = union_components(roots, edges)
    linked = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked),
            "links": link_counts[linked],
            "root": nodes.take(roots[linked]),
        }
    )


def _links(tile: pa.Table, min_cosine: float) -> Iterator[np.ndarray]:
    """Yield the endpoint indices of this tile's links, one batch of dot products at a time.

    A pair is counted only in the first cell that contains both vectors. Pairs that share a core are skipped.
    """
    vectors = tile["vector"].combine_chunks()
    earlier = tile["earlier"].combine_chunks()
    unit_vectors = to_unit_vectors(vectors, len(vectors[0]))
    cores = tile["core"].fill_null(-1).to_numpy()
    counts = earlier.value_lengths().to_numpy()
    earlier_cells = np.where(
        np.arange(counts.max()) < counts[:, None],
        to_matrix(earlier, counts.max()),
        np.nan,
    ).T
    is_high = tile["is_high"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    rows = np.flatnonzero(~is_high)
    columns = rows if is_diagonal else np.flatnonzero(is_high)
    right_vectors = unit_vectors[columns]
    batch_size = min(MAX_DOT_PRODUCTS // (len(columns) + 1) + 1, 256)
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        col_offset = start * is_diagonal
        row_idx, col_idx = np.nonzero(
            unit_vectors[batch] @ right_vectors[col_offset:].T >= min_cosine
        )
        left, right = edges = np.stack([batch[row_idx], columns[col_offset + col_idx]])
        edges = edges[
            :,
            ((left < right) | (not is_diagonal))
            & ((cores[left] != cores[right]) | (cores[left] < 0)),
        ]
        for cells in earlier_cells:
            edges = edges[
                :, (cells[edges[0]] != earlier_cells[:, edges[1]]).all(axis=0)
            ]
        yield edges


def _labels(members: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Compute ``copies``, ``n_links`` and ``component_id`` for each ``digest`` with at least one link."""
    nodes = _deduplicate_with_counts(
        members.filter(F.isnotnull("digest")), "digest", "scope", "core"
    )
    clique = F.when(F.isnotnull("core"), digest("scope", "core"))
    nodes = pin(nodes.select(_node_key(), "copies", clique.alias("clique")))
    core_nodes = nodes.filter(F.isnotnull("clique"))
    cliques = pin(
        core_nodes.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        )
    )
    core_nodes = pin(join_skewed_groups(core_nodes, cliques, "clique", "size"))
    roots = connected_components(
        core_nodes.select("node", "root").unionByName(tile_links.select("node", "root"))
    )
    node_stats = union_by_name(
        nodes.filter(F.isnull("clique")).selectExpr(
            "node", "copies", "copies - 1 AS links"
        ),
        core_nodes.selectExpr("node", "copies", "size - 1 AS links"),
        tile_links.select("node", "links"),
        roots.selectExpr("node", "root.id AS root_id"),
    )
    labels = node_stats.groupBy("node.digest").agg(
        F.sum("copies").alias("copies"),
        F.sum("links").alias("n_links"),
        F.min(F.least("root_id", "node.id")).alias("component_id"),
    )
    return pin(labels.filter("n_links > 0"))
