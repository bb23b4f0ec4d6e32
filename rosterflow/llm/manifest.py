"""A Merkle manifest of a table: one root digest for all rows, and proofs that tie each row to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.common import materialize, number_rows

#: Nodes that share a parent.
FANOUT = 16
#: Nodes more than this many levels above the runs are stored in copies, so that no copy meets more than FANOUT^3 climbing rows.
SHARED = 3

CLIMB = f"""
WITH RECURSIVE climb MAX RECURSION LEVEL 60 AS (
    SELECT node AS run, height, parent, place, folded, '' AS above, subroot, digest AS root FROM {{runs}}
    UNION ALL
    SELECT run, height + 1, next, next_place, transform(folded, f -> sha2(concat(before, f, after), 256)), concat(above, before, after), top, next_digest
    FROM (
        SELECT c.run, c.height, n.parent AS next, n.place AS next_place, n.digest AS next_digest, coalesce(c.subroot, n.subroot) AS top, c.folded, c.above,
               array_join(slice(n.children, 1, c.place), '') AS before, array_join(slice(n.children, c.place + 2, {FANOUT}), '') AS after
        FROM climb c JOIN {{nodes}} n
          ON n.node = c.parent AND n.copy = pmod(xxhash64(c.run), CAST(pow({FANOUT}, greatest(c.height - {SHARED}, 0)) AS BIGINT))
    )
)
SELECT run, folded, above, subroot, root FROM climb WHERE parent IS NULL LIMIT ALL
"""


@dataclass
class Manifest:
    """Stored levels of the tree, as rows that name their ``parent`` (null for the root) and their ``place`` in it.

    ``runs`` holds the lowest nodes with their ``leaves`` (the caller's ``row``
    and its ``digest``), ``nodes`` the others. Both have the ``children``'s digests
    and the node's own ``digest``, repeated as ``subroot`` where it is the top of a group.
    """

    runs: DataFrame
    nodes: DataFrame


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes, so that different rows write different text; null is ``-``."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]).cast("binary"), 256)


def _parents(below: DataFrame, level: int) -> DataFrame:
    """The written level over ``below``: one node for each FANOUT neighbours of a tree; a node alone in its tree keeps its digest."""
    child = F.struct("index", "digest", *[c for c in ("row",) if c in below.columns])
    run = below.groupBy("tree", "trees", F.expr(f"index div {FANOUT}").alias("index"), "total").agg(
        F.sort_array(F.collect_list(child)).alias("leaves"), (F.max("height") + 1).alias("height")
    )
    digests = run.withColumn("children", F.col("leaves.digest")).withColumn("level", F.lit(level))
    own = F.when(F.col("total") == 1, F.get("children", F.lit(0))).otherwise(F.sha2(F.array_join("children", "").cast("binary"), 256))
    grown = digests.withColumn("digest", own).withColumn("total", F.ceil(F.col("total") / FANOUT))
    return materialize(grown if "row" in below.columns else grown.drop("leaves"))


def _linked(level: DataFrame) -> DataFrame:
    """Names each node and its parent; the last node of a group's tree hangs in the tree over all groups (-1)."""
    name = lambda *parts: F.concat_ws(".", *parts)
    alone, inside = F.col("total") == 1, F.col("tree") >= 0
    up = name(F.col("tree"), F.col("level") + 1, F.expr(f"index div {FANOUT}"))
    over = F.when(inside & (F.col("trees") > 1), name(F.lit(-1), F.lit(1), F.expr(f"tree div {FANOUT}")))
    return level.select(
        name("tree", "level", "index").alias("node"),
        F.when(alone, over).otherwise(up).alias("parent"),
        (F.when(alone, F.col("tree")).otherwise(F.col("index")) % FANOUT).cast("int").alias("place"),
        F.when(alone & inside, F.col("digest")).alias("subroot"),
        "digest", "height", "children", *[c for c in ("leaves",) if c in level.columns],
    )


def build(rows: DataFrame, digest: Column, group: Column, order_by: Sequence[Column]) -> Manifest:
    """The manifest of ``rows``: a tree for each value of ``group``, and one over the groups' tops.

    Leaves are in the given order within a group, groups in ascending order with
    null first. Each 16 neighbours get the SHA-256 of their digests as parent,
    until one node is left; a lone leaf is its group's top. Rows that tie in the
    order are placed by their digest; equal rows are leaves of their own. An
    empty table has a manifest without nodes. Columns of any name are kept in ``row``.
    """
    leaves = rows.select(F.struct(*rows.columns).alias("row"), digest.alias("digest"), F.struct(group).alias("group"), F.struct(*order_by).alias("key"))
    numbered = number_rows(leaves, [F.col("group"), F.col("key"), F.col("digest")])
    groups = numbered.groupBy("group").agg(F.min("row_index").alias("start"), F.count(F.lit(1)).alias("total"))
    trees = number_rows(groups, [F.col("group")]).select("group", "start", "total", F.col("row_index").alias("tree"), F.col("row_total").alias("trees"))
    bottom = numbered.join(trees, "group").select(
        "tree", "trees", "total", (F.col("row_index") - F.col("start")).alias("index"), "digest", "row", F.lit(0).alias("height")
    )
    largest, count = trees.agg(F.coalesce(F.max("total"), F.lit(0)), F.count(F.lit(1))).first()
    levels = [_parents(bottom, 1)]
    while largest > FANOUT:
        largest = -(-largest // FANOUT)
        levels.append(_parents(levels[-1].where("total > 1"), len(levels) + 1))
    tops = [t.where("total = 1").select(F.lit(-1).cast("long").alias("tree"), "trees", F.col("trees").alias("total"), F.col("tree").alias("index"), "digest", "height") for t in levels]
    over, upper = reduce(DataFrame.unionByName, tops), []
    while count > 1:
        count = -(-count // FANOUT)
        upper.append(_parents(upper[-1] if upper else over, len(upper) + 1))
    nodes = reduce(DataFrame.unionByName, [_linked(t) for t in [*levels[1:], *upper]], _linked(levels[0]).drop("leaves").limit(0))
    return Manifest(_linked(levels[0]), nodes)


def verify(manifest: Manifest, received: str) -> DataFrame:
    """Climbs from every leaf to the root and compares it with the root of the row as received.

    ``received`` names a column of the manifest's rows: the digest that the row has
    now. Returns the rows' columns and ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of the digests of all siblings on the way, lowest first and from left to right),
    ``folded_root`` (the root that the received digest leads to) and ``verified``.
    Leaves of one run share their way, so they climb as one row.
    """
    spark = manifest.runs.sparkSession
    tall = F.greatest(F.col("height") - F.lit(1 + SHARED), F.lit(0))
    copies = F.sequence(F.lit(0).cast("long"), F.pow(F.lit(FANOUT), tall).cast("long") - 1)
    around = lambda i: (F.array_join(F.slice("children", F.lit(1), i), ""), F.array_join(F.slice("children", i + 2, F.lit(FANOUT)), ""))

    def folded(leaf: Column, i: Column) -> Column:
        """The run's digest with one leaf as received; a lone leaf is passed on as it is."""
        before, after = around(i)
        now = F.coalesce(leaf["row"][received], F.lit(""))
        return F.when(F.get("children", F.lit(0)) == F.col("digest"), now).otherwise(F.sha2(F.concat(before, now, after).cast("binary"), 256))

    climbed = spark.sql(
        CLIMB,
        runs=manifest.runs.select("node", "height", "parent", "place", "subroot", "digest", F.transform("leaves", folded).alias("folded")),
        nodes=manifest.nodes.select("*", F.explode(copies).alias("copy")),
    )
    leaves = climbed.join(manifest.runs.select(F.col("node").alias("run"), "leaves", "children"), "run").select(
        "*", F.posexplode("leaves").alias("at", "own")
    )
    added = {
        "leaf": F.col("own.digest"),
        "subroot": F.col("subroot"),
        "root": F.col("root"),
        "proof_sha256": F.sha2(F.concat(*around(F.col("at")), "above").cast("binary"), 256),
        "folded_root": F.get("folded", F.col("at")),
        "verified": F.get("folded", F.col("at")) == F.col("root"),
    }
    kept = [c for c in manifest.runs.schema["leaves"].dataType.elementType["row"].dataType.names if c not in added]
    return leaves.select(*[F.col("own.row")[c].alias(c) for c in kept], *[c.alias(n) for n, c in added.items()])
