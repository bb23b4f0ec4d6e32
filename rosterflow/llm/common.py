"""Helpers shared by the text operators: written intermediate tables and global row numbers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.session import write_once as materialize

#: monotonically_increasing_id() keeps the task in the bits above these and the row within the task in them.
ROW_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[Column], size: str | None = None) -> DataFrame:
    """Adds ``row_index`` (gapless from 0 in the given order) and ``row_total`` to every row.

    With ``size``, the name of a non-negative long column, also ``size_before``
    (the sum of the sizes of all earlier rows) and ``size_total``. Rows are
    range-partitioned, so no task holds more than its share; totals per task
    give each task its offset. Rows that tie in ``order_by`` are numbered in any
    one order, fixed by a written table. An empty table stays empty.
    """
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    placed = materialize(ranged.withColumn("_place", F.monotonically_increasing_id()))
    task = F.shiftrightunsigned("_place", ROW_BITS)
    within = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    sizes = F.col(size) if size else F.lit(0).cast("long")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the written table.
    offsets = (
        placed.groupBy(task.alias("_task"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(sizes).alias("_size"))
        .select(
            "_task",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_before"),
            F.sum("_rows").over(Window.partitionBy()).alias("row_total"),
            F.sum("_size").over(Window.partitionBy()).alias("size_total"),
        )
    )
    numbered = placed.withColumn("_task", task).join(F.broadcast(offsets), "_task")
    columns = [*df.columns, (F.col("_rows_before") + within).alias("row_index"), "row_total"]
    if size:
        running = Window.partitionBy("_task").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        before = F.col("_size_before") + F.coalesce(F.sum(size).over(running), F.lit(0))
        columns += [before.alias("size_before"), "size_total"]
    return numbered.select(*columns)


def in_task(spark: SparkSession, function: Callable, *args):
    """Runs ``function`` on small arguments in one Spark task and returns its result.

    Models are fitted this way: tasks limit numpy to their own cores, and numpy's
    threads can hang in the process that started Spark.
    """

    def run(batches):
        for _ in batches:
            yield pd.DataFrame({"result": [pickle.dumps(function(*args))]})

    return pickle.loads(spark.range(1, numPartitions=1).mapInPandas(run, "result binary").first()["result"])


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``key``; all of them if there are fewer."""
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
