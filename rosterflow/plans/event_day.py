"""Job: a whole event day, each step on the tables that the one before published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.ids import row_id
from rosterflow.operators import changes as C
from rosterflow.operators.arrivals import check_in_arrivals
from rosterflow.operators.reports import event_pages
from rosterflow.plans.changes import check_in_batch
from rosterflow.plans.ingest import roster_upload_ingest
from rosterflow.plans.params import DEFAULT_NOW
from rosterflow.plans.store import SnapshotStore, version_label
from rosterflow.sources.tables import Tables


def event_day_run(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, store: SnapshotStore | None = None,
                  version: str | None = None) -> DataFrame:
    """Loads the guest lists, checks people in at the desk and the door, adds walk-ins, and returns every event's figures.

    The last version holds the final roster and participants with the outcome
    of every arrival and walk-in. A rerun on the same inputs returns it unchanged.
    """
    store = store or SnapshotStore.for_session(spark)
    version = version or version_label("event_day_run", now, spark, tables_dir)
    # Labels sort in the order of the steps, so that the last one is the newest.
    lists, desk, day = (f"{version}-{step}" for step in ("1-lists", "2-desk", "3-day"))
    if store.is_committed(day):
        return store.read("event_pages", day)
    roster_upload_ingest(spark, tables_dir, store, lists)
    loaded = Tables(spark, tables_dir, {"roster": store.read("roster", lists)})
    check_in_batch(spark, tables_dir, now, store, desk, loaded)
    t = Tables(spark, tables_dir, {name: store.read(name, desk) for name in ("roster", "participants")})
    outcomes = store.write_tables(day, {
        "arrival_outcomes": check_in_arrivals(t.door_arrivals, t.roster, t.reg_events, t.users),
        "walk_in_outcomes": C.walk_in(t.checkin_requests, t.reg_events, t.users),
    })
    arrived = outcomes["arrival_outcomes"]
    links = arrived.where("status = 'checked_in'").select("roster_id", row_id("participant", "roster_id").alias("participant_id"))
    added = C.checked_in_participants(arrived, now).unionByName(C.walk_in_participants(outcomes["walk_in_outcomes"], now))
    final = store.write_tables(day, {
        "participants": C.append_rows(t.participants, added),
        "roster": C.mark_registered(t.roster, links),
    })
    pages = store.write_table(day, "event_pages", event_pages(t.reg_events, final["participants"], final["roster"]))
    store.commit(day, [*outcomes, *final, "event_pages"])
    return pages
