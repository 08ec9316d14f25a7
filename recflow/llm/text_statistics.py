"""Statistics of whole texts for rules on their quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recflow.llm.wordhash import Block, blocks, phrases

WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words"]


def _table(values) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


IN_WORD = ~_table(b" \t\n\v\f\r")
IN_LINE = ~_table(b"\n")
CHARACTER_IN_WORD = IN_WORD & ~_table(range(0x80, 0xC0))   # the first byte of each
IS_SYMBOL, IS_CAPITAL = _table(SYMBOLS), _table(range(65, 91))


def count_block(block: Block) -> dict[str, np.ndarray]:
    """Each of :data:`COUNTS` for each text of a block."""
    count = len(block.ends)
    starts, ends = block.spans(IN_WORD)
    owner, words = block.owner(starts), block.hashes(starts, ends)

    windows = phrases(words, WINDOW_WORDS)
    whole = owner[:len(windows)] == owner[WINDOW_WORDS - 1:][:len(windows)]
    keys = windows + owner[:len(windows)].astype(np.uint64)
    _, which, often = np.unique(keys[whole], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(windows) + 2 * (WINDOW_WORDS - 1), bool)
    repeated[WINDOW_WORDS - 1:][np.flatnonzero(whole)] = often[which] > 1
    covered = np.logical_or.reduce([repeated[k:k + len(words)] for k in range(WINDOW_WORDS)]) if len(windows) else np.zeros(len(words), bool)

    line_starts, line_ends = block.spans(IN_LINE)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)   # with a word
    lines, line_owner = block.hashes(line_starts, line_ends)[filled], block.owner(line_starts)[filled]
    return {
        "n_words": np.bincount(owner, minlength=count),
        "word_chars": block.sums(CHARACTER_IN_WORD),
        "n_symbols": block.sums(IS_SYMBOL),
        "n_dup_lines": np.bincount(line_owner, minlength=count) - distinct(line_owner, lines, count),
        "n_repeat_words": np.bincount(owner[covered], minlength=count),
        "n_capitals": block.sums(IS_CAPITAL),
        "n_distinct_words": distinct(owner, words, count),
    }


def distinct(owner: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """How many different hashes each text has."""
    _, first = np.unique(hashes + owner.astype(np.uint64), return_index=True)
    return np.bincount(owner[first], minlength=count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and :data:`COUNTS` (long) for each row of ``doc_id, text``; a null text counts as empty.

    Words are what ASCII white space separates, ``word_chars`` their code
    points.  ``n_dup_lines`` are lines with a word that equal an earlier line.
    ``n_repeat_words`` are words in windows of three that the text has twice
    or more, the first ones included.  Words and lines are compared by
    64-bit hashes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            for first, block in blocks(texts):
                found = count_block(block)
                ids = batch.column("doc_id").slice(first, len(block.ends))
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | {name: pa.array(found[name], pa.int64()) for name in COUNTS})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as binary) as text") \
        .mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in COUNTS))
