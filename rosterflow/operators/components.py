"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import write_once


def connected_components(edges: DataFrame) -> DataFrame:
    """Returns ``node`` and ``root`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``, of one orderable type).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    graph stays connected and shrinks to one star around each root, in about as
    many rounds as the logarithm of the longest path. Edges with a null, or from a node to itself, are ignored.
    """

    def ordered(e: DataFrame) -> DataFrame:
        return e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    now, seen = write_once(ordered(edges)), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        seen = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        now = write_once(ordered(wide.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low)))
