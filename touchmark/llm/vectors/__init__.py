"""Operators on embedding vectors: near-duplicate grouping and compression by product quantisation."""

from touchmark.llm.vectors.cells import CellIndex
from touchmark.llm.vectors.codes import (
    Codebooks,
    codebook_table,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    train_codebooks,
)
from touchmark.llm.vectors.duplicates import drop_similar_vectors, similar_vector_groups
from touchmark.llm.vectors.recall import link_recall

__all__ = [
    "CellIndex",
    "Codebooks",
    "codebook_table",
    "decode_vectors",
    "drop_similar_vectors",
    "encode_vectors",
    "link_recall",
    "load_codebooks",
    "similar_vector_groups",
    "train_codebooks",
]
