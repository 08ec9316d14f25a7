r"""Conversations as training texts, put together byte by byte in one buffer.

A turn becomes ``<|turn|>role<|text|>what was said<|end|>``.  Inside roles and
texts a backslash is put before every backslash and before the bar of every
``<|``, so that no text can forge a mark, and everything can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
LEARNED_ROLE = "assistant"
# A longer conversation goes on in further rows.
RECORD_BYTES = 16 << 20
# Bytes that are copied at once.
STEP = 1 << 20


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text) if "\\" in text else text


class Column:
    """The texts of a column without nulls end to end, where each begins and ends, and what needs a backslash."""

    def __init__(self, texts: pa.Array):
        _, edges, data = texts.buffers()
        edges = np.frombuffer(edges, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)[edges[0]:edges[-1]]
        self.edges = edges - edges[0]
        bars = np.flatnonzero(self.data[1:] == ord("|")) + 1
        bars = np.setdiff1d(bars[self.data[bars - 1] == ord("<")], self.edges)
        self.escapes = np.union1d(np.flatnonzero(self.data == ord("\\")), bars)
        self.escaped_before = np.searchsorted(self.escapes, self.edges)

    def lengths(self) -> np.ndarray:
        return np.diff(self.edges) + np.diff(self.escaped_before)

    def copy_to(self, out: np.ndarray, begins: np.ndarray) -> None:
        """Put each text, with its backslashes, where it begins in ``out``."""
        # Between these places, all bytes move by the same distance.
        cuts = np.union1d(self.edges[:-1], self.escapes)
        cuts = cuts[cuts < len(self.data)]
        text = np.searchsorted(self.edges, cuts, side="right") - 1
        move = (begins - self.edges[:-1] - self.escaped_before[:-1])[text] + np.searchsorted(self.escapes, cuts, side="right")
        out[self.escapes + move[np.searchsorted(cuts, self.escapes)] - 1] = ord("\\")
        ends = np.append(cuts[1:], len(self.data))
        for low in range(0, len(self.data), STEP):
            high = min(low + STEP, len(self.data))
            part = slice(np.searchsorted(cuts, low, side="right") - 1, np.searchsorted(cuts, high))
            count = np.minimum(ends[part], high) - np.maximum(cuts[part], low)
            out[np.arange(low, high) + np.repeat(move[part], count)] = self.data[low:high]


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Format turns; ``firsts`` are the numbers of those that begin a record.

    Returns the records, and for each turn where its text begins in its record and how long it is, in code points.
    """
    columns = {1: Column(roles), 3: Column(texts)}
    marks = {k: np.frombuffer(mark.encode(), np.uint8) for k, mark in zip((0, 2, 4), (TURN, TEXT, END))}
    lengths = np.zeros((len(texts), 5), np.int64)         # mark, role, mark, text, mark
    for k, part in marks.items():
        lengths[:, k] = len(part)
    for k, part in columns.items():
        lengths[:, k] = part.lengths()
    ends = np.cumsum(lengths).reshape(-1, 5)
    begins = ends - lengths

    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    for k, part in marks.items():
        out[begins[:, k, None] + np.arange(len(part))] = part
    for k, part in columns.items():
        part.copy_to(out, begins[:, k])

    offsets = np.append(begins[firsts, 0], len(out))
    records = pa.Array.from_buffers(pa.string(), len(firsts), [None, pa.py_buffer(offsets.astype(np.int32)), buffer])
    # A code point has one byte that doesn't continue another.
    edges = np.stack([begins[:, 0], begins[:, 3], ends[:, 3]], axis=1).reshape(-1)
    points = np.add.reduceat((out & 0xC0) != 0x80, edges, dtype=np.int64)
    points[1::3][lengths[:, 3] == 0] = 0                  # reduceat gives an empty part its next byte
    points = points.reshape(-1, 3)
    before = np.cumsum(points).reshape(-1, 3) - points
    record = np.repeat(firsts, np.diff(np.append(firsts, len(texts))))
    return records, before[:, 1] - before[record, 0], points[:, 1]


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again in batches that hold whole records."""
    waiting, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            size += batch.nbytes
            if size < RECORD_BYTES:
                continue
        if not waiting:
            return
        rows = pa.concat_batches(waiting)
        end = len(rows) if batch is None else int(np.flatnonzero(rows.column("begins").to_numpy(zero_copy_only=False))[-1])
        if end:
            yield rows.slice(0, end)
        waiting, size = [rows.slice(end)], rows.slice(end).nbytes
        if batch is None:
            return


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``conv_id, part, n_turns, formatted, learned`` from rows of ``conv_id, turn, role, text``.

    A conversation is one row, with ``part`` 0; beyond 16 MB it goes on in further rows.
    ``learned`` lists where the texts of ``learned_role`` stand in ``formatted``, as
    ``start`` (from 0) and ``length`` in code points, for a loss mask.  Turns come in order of
    ``turn``, equal ones of role and text; repeated rows are turns of their own, a null
    ``turn`` comes first, and a null role or text is empty.

    One task formats a conversation, since its order matters, but never holds more than a part of it.
    """
    inside = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.octet_length("role") + F.octet_length("text")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("before", F.coalesce(F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("part", F.floor(F.col("before") / RECORD_BYTES).cast("int"))
            .withColumn("begins", ~F.lag("part").over(inside).eqNullSafe(F.col("part")))
            .select("conv_id", "part", "begins", "role", "text"))

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_records(batches):
            firsts = np.flatnonzero(batch.column("begins").to_numpy(zero_copy_only=False))
            if not len(firsts):
                continue
            records, start, length = assemble(batch.column("role"), batch.column("text"), firsts)
            learned = pc.equal(batch.column("role"), learned_role).to_numpy(zero_copy_only=False)
            spans = pa.StructArray.from_arrays([pa.array(start[learned]), pa.array(length[learned])], ["start", "length"])
            edges = np.append(0, np.cumsum(learned))[np.append(firsts, len(learned))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(pa.array(firsts)) for name in ("conv_id", "part")),
                 pa.array(np.diff(np.append(firsts, len(learned)))), records,
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans)],
                ["conv_id", "part", "n_turns", "formatted", "learned"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(assemble_batches, f"conv_id {kind}, part int, n_turns long, formatted string, "
                                             "learned array<struct<start: long, length: long>>")


def digest_conversations(records: DataFrame) -> DataFrame:
    """Read back what :func:`format_conversations` returned, to compare two runs or a copy.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line break, text and line break of each turn),
    ``loss_chars, loss_sha256`` (of the learned texts) and ``formatted_chars``.

    The parts of a conversation must follow each other in one partition, as they do there.  Order a
    stored copy again first: ``records.repartition("conv_id").sortWithinPartitions("conv_id", "part")``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, turns, loss = [], None, None
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("conv_id", "part", "formatted", "learned"))):
                conv_id, part, formatted, learned = (value.as_py() for value in row)
                if part == 0:
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    done.append([conv_id, 0, "", 0, "", 0])
                found = done[-1]
                for role, text in FORMATTED_TURN.findall(formatted):
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    found[1] += 1
                for span in learned:
                    text = unescape(formatted[span["start"]:span["start"] + span["length"]])
                    loss.update(text.encode())
                    found[3] += len(text)
                found[2], found[4], found[5] = turns.hexdigest(), loss.hexdigest(), found[5] + len(formatted)
            # The last conversation may go on in the next batch.
            if len(done) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done[:-1])], names)
                done = done[-1:]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "part", "formatted", "learned").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
