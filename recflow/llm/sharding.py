"""Even shards by a consistent-hash ring with bounded loads."""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recflow.sources.staging import materialize

RING_BITS = 16
VIRTUAL_NODES = 100


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``position, shard`` of every virtual node in ring order; a position is taken once."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            taken.setdefault(zlib.crc32(f"shard {shard} node {node}".encode()) >> (32 - RING_BITS), shard)
    missing = set(range(shards)) - set(taken.values())
    if missing:
        raise ValueError(f"{shards} shards don't fit a ring of {1 << RING_BITS} positions")
    return sorted(taken.items())


def share_arcs(counts: dict[int, int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which keys of each arc go to which shard: ``arc, first, last, shard, slot``.

    ``counts`` has the number of keys by arc, ``owners`` the shard at the end
    of each arc and ``room`` how many keys each shard may hold.  A shard
    takes keys of its own arcs first.  Keys that found it full continue
    clockwise to the next shard with room.  Keys are named by their number
    within their arc, and ``slot`` is the place of the first of them in its
    shard.
    """
    size, held, parts, rest = len(owners), [0] * len(room), [], []
    onward = list(range(size))   # from an arc to the next one whose shard may have room

    def open_arc(arc: int) -> int:
        path = []
        while held[owners[arc]] == room[owners[arc]]:
            path.append(arc)
            arc = onward[arc] if onward[arc] != arc else (arc + 1) % size
        for passed in path:
            onward[passed] = arc
        return arc

    def put(arc: int, first: int, last: int, shard: int) -> int:
        taken = min(last - first, room[shard] - held[shard])
        if taken:
            parts.append((arc, first, first + taken, shard, held[shard]))
            held[shard] += taken
        return first + taken

    for arc, count in sorted(counts.items()):
        first = put(arc, 0, count, owners[arc])
        if first < count:
            rest.append((arc, first, count))
    for arc, first, last in rest:
        while first < last:
            first = put(arc, first, last, owners[open_arc(arc)])
    return parts


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``doc_id, text``.

    The ring position of a document follows from its id.  Each shard holds up
    to ``1 + slack`` times the mean number of rows.  Without slack, the
    numbers of rows of any two shards differ by one at most, and with more
    slack fewer rows move when a shard is added.  ``size`` is the UTF-8 bytes
    of the text plus 16, and a null text counts as empty.  Slots count from 0
    without gaps.  Repeated rows get a slot each.

    The driver sees one row count for each arc of the ring, of which there
    are ``shards * virtual_nodes`` at most, never the documents.
    """
    spark = docs.sparkSession
    nodes = ring(shards, virtual_nodes)
    owners = [shard for _, shard in nodes]
    starts = [0] + [position + 1 for position, _ in nodes]
    # Positions after the last node belong to the first one.
    arcs = [(a, b, k % len(nodes)) for k, (a, b) in enumerate(zip(starts, [p for p, _ in nodes] + [(1 << RING_BITS) - 1]))]
    cells = _table(spark, [x for x in arcs if x[0] <= x[1]], "first_cell int, last_cell int, arc int") \
        .select("arc", F.explode(F.sequence("first_cell", "last_cell")).alias("cell"))

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.select("doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.xxhash64("doc_id").alias("point")) \
        .withColumn("cell", F.shiftrightunsigned("point", 64 - RING_BITS).cast("int"))
    keyed = materialize(keyed.join(F.broadcast(cells), "cell").drop("cell"), "ring_keys")

    counts = {r.arc: r["count"] for r in keyed.groupBy("arc").count().collect()}
    total = sum(counts.values())
    if slack:
        room = [-int(-(1 + slack) * total // shards)] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    parts = F.broadcast(_table(spark, share_arcs(counts, owners, room),
                               "arc int, first long, last long, shard int, start long"))
    number = F.row_number().over(Window.partitionBy("arc").orderBy("point", "doc_id", "text_crc32", "size")) - 1
    numbered = keyed.withColumn("number", number.cast("long"))
    return numbered.join(parts, (numbered.arc == parts.arc) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - F.col("first")).alias("slot"))


def _table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from the driver's values."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ': ')}>>"
                                                      .replace(",: ", ", "))))
