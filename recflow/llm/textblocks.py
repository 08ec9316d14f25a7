"""Texts of an Arrow column in blocks of bounded size, and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The texts, null ones empty, in slices of about ``size`` bytes, each with the number of its first text.

    A longer text is a slice of its own.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        count = max(1, int(np.searchsorted(ends, before + size, side="right")) - first)
        yield first, texts.slice(first, count)
        first += count


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words that ASCII white space separates, and for each word the number of its text."""
    parts = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    parts = parts.flatten()
    filled = pc.greater(pc.binary_length(parts), 0)
    return parts.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
