"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.common import number_rows


def assign_shards(docs: DataFrame, size: str, order_by: Sequence[Column], shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in the shard) to every row.

    Rows stay in the given order; the running byte total is cut at equal
    targets, and a row goes to the shard in which its middle byte lies, so no
    shard is off its target by more than one row's size. ``size`` names a
    column of bytes; null and negative sizes count as 0. If all sizes are 0,
    all rows go to shard 0. Repeated rows are rows of their own. Columns of
    ``docs`` are kept; one named like a column added here is replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    measured = docs.select(
        F.struct(*kept).alias("row"),
        F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("bytes"),
        F.struct(*order_by).alias("place"),
    )
    numbered = number_rows(measured, [F.col("place"), F.xxhash64("row"), F.monotonically_increasing_id()], "bytes")
    # Twice the middle byte over twice the total; the product stays in range up to 10^18 bytes over all shards.
    target = F.expr(f"((2 * size_before + bytes) * {shards}L) div greatest(2 * size_total, 1L)")
    cut = numbered.withColumn("shard", F.least(target, F.lit(shards - 1)).cast("int"))
    starts = cut.groupBy("shard").agg(F.min("row_index").alias("start"))
    return cut.join(F.broadcast(starts), "shard").select("row.*", "shard", (F.col("row_index") - F.col("start")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard as one folder ``shard=<n>`` of Parquet files, rows in slot order within a file.

    Large shards span several files; tasks get equal shares of the rows, not whole shards.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
