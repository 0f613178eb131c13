"""Train the block classifier on labelled pages, and apply it to a DataFrame of pages."""

from __future__ import annotations

from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import broadcast_model, map_texts
from touchmark.llm.extraction.blocks import BLOCK_SEPARATOR, Page, join_blocks
from touchmark.llm.extraction.crf import Chain, Crf, fit_crf
from touchmark.llm.extraction.features import (
    get_block_edge_types,
    extract_block_features,
)
from touchmark.llm.spans import bind

MAX_CHAIN_BLOCKS = 128

_STEP_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "is_piece": pa.bool_(),
        "features": pa.list_(pa.string()),
        "edge": pa.int32(),
    }
)
_STEPS_SCHEMA = (
    "array<struct<text: string, is_piece: boolean, features: array<string>, edge: int>>"
)


def train_extractor(
    training_df: DataFrame,
    max_chains: int = 2000,
    html_col: str = "html",
    main_text_col: str = "main_text",
) -> Crf:
    """Fit a CRF on pages labelled with their ground-truth main text, with blocks separated by blank lines.

    Spark parses and labels all pages, and splits each into chains of up to ``MAX_CHAIN_BLOCKS`` blocks.
    Training uses at most ``max_chains`` distinct chains, sampled by hash. Rows with null main text are
    unlabelled and ignored. If there are no labelled rows, the model drops every block.
    """
    featurized_blocks = map_texts(html_col, lambda: _featurize_pages, _STEPS_SCHEMA)
    labelled_df = training_df.filter(F.isnotnull(main_text_col))
    pages = labelled_df.select(
        featurized_blocks.alias("blocks"), F.col(main_text_col).alias("main")
    )
    chunk_starts = F.sequence(F.lit(1), F.size("blocks") + 1, F.lit(MAX_CHAIN_BLOCKS))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("blocks", start, MAX_CHAIN_BLOCKS)
    )
    chunks_df = pages.select("main", F.explode(chunks).alias("steps"))

    def label_step(step: Column, main_blocks: Column) -> Column:
        is_main_text = F.when(step["is_piece"], F.contains("main", step["text"]))
        return is_main_text.otherwise(F.array_contains(main_blocks, step["text"])).cast(
            "int"
        )

    labels = bind(
        F.split("main", BLOCK_SEPARATOR),
        lambda main_blocks: F.transform(
            "steps", lambda step: label_step(step, main_blocks)
        ),
    )
    chains_df = (
        chunks_df.filter(F.size("steps") > 0)
        .select("steps.features", "steps.edge", labels.alias("labels"))
        .distinct()
    )
    sample = (
        chains_df.orderBy(F.xxhash64(*chains_df.columns)).limit(max_chains).toArrow()
    )
    return fit_crf([Chain(*chain.values()) for chain in sample.to_pylist()])


def extract_main_text(
    pages: DataFrame, model: Crf, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with the blocks classified as main text, in page order and separated by blank lines.

    Pages are decoded in full, regardless of length. Null, empty and boilerplate-only pages yield an
    empty string. Rows are processed independently, and an empty DataFrame produces no rows.
    """
    get_model = broadcast_model(pages.sparkSession, model)
    return pages.withColumn(
        output_col,
        map_texts(
            html_col,
            lambda: partial(_extract_main_text_batch, model=get_model()),
            "string",
        ),
    )


def _featurize_pages(htmls: pa.Array) -> pa.Array:
    def build_steps(page: Page) -> list[tuple]:
        featurized_blocks = zip(
            page.blocks, extract_block_features(page), get_block_edge_types(page)
        )
        return [
            (block.text, block.is_piece, sorted(features), edge)
            for block, features, edge in featurized_blocks
        ]

    return pa.array(
        [build_steps(Page(html)) for html in htmls.to_pylist()],
        pa.list_(_STEP_ARROW_TYPE),
    )


def _extract_main_text_batch(htmls: pa.Array, model: Crf) -> pa.Array:
    def extract_text(page: Page) -> str:
        return join_blocks(
            compress(
                page.blocks,
                model.decode(extract_block_features(page), get_block_edge_types(page)),
            )
        )

    return pa.array(
        [extract_text(Page(html)) for html in htmls.to_pylist()], pa.string()
    )
