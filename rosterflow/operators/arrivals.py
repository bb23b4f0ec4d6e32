"""People who show an identifier at the door instead of being picked from the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import search_term
from rosterflow.operators.access import scoped_events
from rosterflow.operators.changes import check_in
from rosterflow.operators.ordering import rank_within


def check_in_arrivals(arrivals: DataFrame, roster: DataFrame, reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of every arrival: checked_in, not_authorized or not_listed.

    An arrival takes a pending roster row of its event with the same
    identifier, ignoring case and surrounding white space. The first arrival
    takes the first such row, the second the next, so no row is taken twice.
    Output: as ``changes.check_in``, with the arrival as request.
    """
    key = ["event_id", "key"]
    asked = arrivals.dropDuplicates(["arrival_id"]).select(
        F.col("arrival_id").alias("request_id"), "event_id", "actor_id", F.col("arrived_at").alias("requested_at"), search_term("identifier").alias("key"))
    events = scoped_events(reg_events).select(F.col("id").alias("event_id"), "organization_id")
    staff = users.select(F.col("id").alias("actor_id"), "organization_id")
    allowed = asked.join(events, "event_id").join(staff, ["actor_id", "organization_id"], "left_semi").drop("organization_id")
    listed = roster.where(~F.col("is_registered")).select(F.col("id").alias("roster_id"), "event_id", search_term("identifier_value").alias("key"))
    wanted = listed.join(allowed.select(*key), key, "left_semi")
    turns = rank_within(allowed, key, [F.col("requested_at").asc(), F.col("request_id").asc()], "turn", "long")
    rows = rank_within(wanted, key, [F.col("roster_id").asc()], "turn", "long")
    taken = turns.join(rows, [*key, "turn"]).select("request_id", F.lit("roster").alias("kind"), "roster_id", "event_id", "actor_id", "requested_at")
    done = check_in(taken, roster, reg_events, users)
    member = allowed.select("request_id", F.lit("not_listed").alias("status"))
    left = asked.join(done, "request_id", "left_anti").join(member, "request_id", "left").withColumn("status", F.coalesce("status", F.lit("not_authorized")))
    return done.unionByName(left.drop("key"), allowMissingColumns=True)
