"""Array steps that several operators run inside their tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Columns = Sequence[np.ndarray]


def radix_argsort(columns: Columns) -> np.ndarray:
    """The order of the rows by unsigned columns, the first column first.

    This is ``lexsort`` as a radix sort. NumPy sorts values many times faster than indices, so each
    pass sorts a few dozen bits of the key with the row's place packed below them.
    """
    size = len(columns[0])
    place_bits = size.bit_length()
    digits, used = [], 64
    for column in reversed(columns):
        width = int(column.max(initial=0)).bit_length()
        taken = 0
        while taken < width:
            if used == 64:
                digits.append(np.zeros(size, np.uint64))
                used = place_bits
            digits[-1] |= column.astype(np.uint64, copy=False) >> taken << used
            step = min(width - taken, 64 - used)
            taken, used = taken + step, used + step
    order = places = np.arange(size)
    for digit in digits:
        packed = (digit if order is places else digit[order]) | places.view(np.uint64)
        packed.sort()
        moves = packed.view(np.int64) & ((1 << place_bits) - 1)
        order = moves if order is places else order[moves]
    return order


def run_starts(columns: Columns) -> np.ndarray:
    """Whether each row differs from the row before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def union_components(roots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each node's smallest connected node, after the links in the two rows of ``ends`` are added to ``roots``."""
    roots = roots.copy()
    while ((pairs := roots[ends])[0] != pairs[1]).any():
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
