"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.sources.staging import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: nodes that links connect share a component value.

    ``links`` has two long columns ``a`` and ``b``.  A component value is an
    arbitrary number, unique to its component.  Nulls and links from a node
    to itself are ignored, and a node without another link isn't returned.

    Every step contracts the graph.  A node takes the smallest number among
    itself and its neighbours, and links between merged nodes vanish.  Nodes
    are renumbered before each step by a hash that maps no two numbers to
    one, so the expected number of steps grows with the logarithm of the
    number of nodes, whatever the shape of the graph.  Minima are
    aggregated before the shuffle, and each join reads written tables, so
    that adaptive execution can split the rows of a node with very many links.
    """
    links = materialize(links.select(F.col("a").cast("long"), F.col("b").cast("long"))
                        .filter(F.col("a") != F.col("b")), "links")
    members = None
    step = 0
    while members is None or not links.isEmpty():
        def number(column: str, salt: int = step):
            return F.xxhash64(F.lit(salt), F.col(column))

        numbered = links.select(number("a").alias("a"), number("b").alias("b"))
        both = numbered.union(numbered.select("b", "a"))
        merged = materialize(both.groupBy(F.col("a").alias("was"))
                             .agg(F.least(F.col("was"), F.min("b")).alias("now")), "merged")
        if members is None:
            nodes = links.select("a").union(links.select("b")).distinct()
            members = nodes.select(F.col("a").alias("node"), number("a").alias("was"))
        else:
            members = members.select("node", number("component").alias("was"))
        members = materialize(members.join(merged, "was", "left")
                              .select("node", F.coalesce("now", "was").alias("component")), "members")
        ends = [merged.select(F.col("was").alias(end), F.col("now").alias(f"new_{end}")) for end in ("a", "b")]
        links = materialize(numbered.join(ends[0], "a").join(ends[1], "b")
                            .filter(F.col("new_a") != F.col("new_b"))
                            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                            .distinct(), "links")
        step += 1
    return members
