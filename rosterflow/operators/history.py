"""Versions of roster rows over time, rebuilt from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_history(roster: DataFrame, change_log: DataFrame) -> DataFrame:
    """One row per version of a roster row: who was on which event's list, and checked in, from when to when.

    The given roster comes first (seq -1, valid since its upload). Each message,
    in log order whatever its delivery, ends the version before it; all but a
    DELETE begin one. Open versions have a null ``valid_to``.
    Output: id, seq, event_id, is_registered, valid_from, valid_to.
    """
    start = roster.select("id", F.lit(-1).cast("long").alias("seq"), "event_id", "is_registered", F.col("uploaded_at").alias("valid_from"), F.lit(True).alias("begins"))
    messages = change_log.where("table_name = 'roster'").select(
        "id", "seq", "new_roster.event_id", "new_roster.is_registered", F.col("commit_ts").alias("valid_from"), (F.col("op") != "DELETE").alias("begins")
    )
    # Dealt by id once, for both the repeated messages and the order of each row's versions.
    steps = start.unionByName(messages).repartition("id").dropDuplicates(["id", "seq"])
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("seq"))
    return steps.withColumn("valid_to", following).where("begins").drop("begins")
