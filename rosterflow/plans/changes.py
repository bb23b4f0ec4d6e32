"""Jobs: desk check-ins, walk-ins, event administration, deletions and repairs.

Each job computes the next tables from the current ones and a batch of
requests, writes them as one committed version in the snapshot store (so
related tables switch together), keeps rejected requests with their reasons,
and returns its report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.ids import row_id
from rosterflow.operators import accounts as Ac
from rosterflow.operators import changes as C
from rosterflow.operators.staff import apply_staff_edits, judge_staff_edits
from rosterflow.plans.params import DEFAULT_NOW
from rosterflow.plans.store import SnapshotStore, version_label
from rosterflow.sources.tables import Tables


def _store_version(spark, store, version, job, now, tables_dir):
    store = store or SnapshotStore.for_session(spark)
    return store, version or version_label(job, now, spark, tables_dir)


def _done(store: SnapshotStore, version: str, table: str):
    """The result of a version committed by an earlier run, if any."""
    return store.read(table, version) if store.is_committed(version) else None


def check_in_batch(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, store: SnapshotStore | None = None,
                   version: str | None = None, tables: Tables | None = None) -> DataFrame:
    """Applies all roster check-in requests.

    Publishes in one version: participants with one new row per checked-in
    request, the roster with those rows flagged and linked, and the rejected
    requests. Participant ids derive from the roster row, so a rerun of the
    same batch adds nothing. ``tables`` replaces those of the folder in a chain
    of jobs. Returns one outcome per request.
    """
    t = tables or Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "check_in_batch", now, tables_dir)
    done = _done(store, version, "checkin_outcomes")
    if done is not None:
        return done.select("request_id", "roster_id", "status", "full_name", "email", "dni", "area")
    outcomes = store.write_table(version, "checkin_outcomes",
                                 C.check_in(t.checkin_requests, t.roster, t.reg_events, t.users))
    new_p = C.checked_in_participants(outcomes, now)
    links = outcomes.where(F.col("status") == "checked_in").select(
        "roster_id", row_id("participant", "roster_id").alias("participant_id"))
    store.write_tables(version, {"participants": C.append_rows(t.participants, new_p),
                                 "roster": C.mark_registered(t.roster, links)})
    store.commit(version, ["checkin_outcomes", "participants", "roster"])
    return outcomes.select("request_id", "roster_id", "status", "full_name", "email", "dni", "area")


def walk_in_batch(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, store: SnapshotStore | None = None,
                  version: str | None = None) -> DataFrame:
    """Validates walk-ins and adds the valid ones as participants; the roster is untouched."""
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "walk_in_batch", now, tables_dir)
    done = _done(store, version, "walk_in_outcomes")
    if done is not None:
        return done.select("request_id", "event_id", "status", "full_name", "email", "area")
    outcomes = store.write_table(version, "walk_in_outcomes", C.walk_in(t.checkin_requests, t.reg_events, t.users))
    store.write_table(version, "participants",
                      C.append_rows(t.participants, C.walk_in_participants(outcomes, now)))
    store.commit(version, ["walk_in_outcomes", "participants"])
    return outcomes.select("request_id", "event_id", "status", "full_name", "email", "area")


def event_admin_batch(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, store: SnapshotStore | None = None,
                      version: str | None = None) -> DataFrame:
    """Applies event create, update and soft-delete requests; returns the next reg_events."""
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "event_admin_batch", now, tables_dir)
    done = _done(store, version, "reg_events")
    if done is not None:
        return done
    outcomes, nxt = C.event_admin(t.event_edits, t.reg_events, t.users, now)
    store.write_table(version, "event_edit_outcomes", outcomes)
    nxt = store.write_table(version, "reg_events", nxt)
    store.commit(version, ["event_edit_outcomes", "reg_events"])
    return nxt


def cascade_delete(spark: SparkSession, tables_dir: str, store: SnapshotStore | None = None,
                   version: str | None = None) -> DataFrame:
    """Purges soft-deleted events with their participants and roster rows.

    Writes the three next tables in one version (events, then participants,
    then roster) and returns per table: rows_before, rows_deleted, rows_after,
    links_cleared.
    """
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "cascade_delete", DEFAULT_NOW, tables_dir)
    done = _done(store, version, "cascade_report")
    if done is not None:
        return done
    ev, parts, roster = C.cascade_delete(t.reg_events, t.participants, t.roster)
    ev = store.write_table(version, "reg_events", ev)
    parts = store.write_table(version, "participants", parts.select(t.participants.columns))
    cleared = roster.agg(F.count_if("link_cleared").alias("links_cleared"))
    roster = store.write_table(version, "roster", roster.select(t.roster.columns))

    def line(name, before, after, cleared=None):
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"))
        c = spark.range(1).select(F.lit(0).cast("long").alias("links_cleared")) if cleared is None else cleared
        return b.join(a, how="inner").join(c, how="inner").select(
            F.lit(name).alias("table_name"), "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after", "links_cleared")

    report = (line("reg_events", t.reg_events, ev)
              .unionByName(line("participants", t.participants, parts))
              .unionByName(line("roster", t.roster, roster, cleared)))
    report = store.write_table(version, "cascade_report", report.coalesce(1))
    store.commit(version, ["reg_events", "participants", "roster", "cascade_report"])
    return report


def set_null_on_delete(spark: SparkSession, tables_dir: str, store: SnapshotStore | None = None,
                       version: str | None = None) -> DataFrame:
    """Clears roster links to participants that no longer exist; reports the repaired rows."""
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "set_null_on_delete", DEFAULT_NOW, tables_dir)
    done = _done(store, version, "roster_repair")
    if done is None:
        done = _repair(t, store, version)
    return done.where(F.col("link_cleared")).select(
        F.col("id").alias("roster_id"), "event_id", "old_participant_id", "is_registered")


def _repair(t: Tables, store: SnapshotStore, version: str) -> DataFrame:
    repaired = C.set_null_links(t.roster.withColumn("old_participant_id", F.col("registered_participant_id")),
                                t.participants.select("id"), mode="missing")
    repaired = store.write_table(version, "roster_repair", repaired)
    store.write_table(version, "roster", repaired.drop("old_participant_id", "link_cleared"))
    store.commit(version, ["roster_repair", "roster"])
    return repaired


def patch_rows(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, store: SnapshotStore | None = None,
               version: str | None = None) -> DataFrame:
    """Patches users' own display names from account metadata; returns the next users table."""
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "patch_rows", now, tables_dir)
    done = _done(store, version, "users")
    if done is not None:
        return done
    nxt = Ac.patch_rows(t.users, Ac.name_patches(t.auth_accounts), ["full_name"], now)
    nxt = store.write_version(version, {"users": nxt})["users"]
    return nxt


def reassign_user_org(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, store: SnapshotStore | None = None,
                      version: str | None = None) -> DataFrame:
    """Makes users without a valid organization admins of the default organization."""
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "reassign_user_org", now, tables_dir)
    done = _done(store, version, "reassign_report")
    if done is not None:
        return done
    report, nxt = Ac.reassign_user_org(t.users, t.organizations, Ac.default_org_id(t.organizations), now)
    return store.write_version(version, {"users": nxt, "reassign_report": report})["reassign_report"]


def backfill_event_org(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, creators: DataFrame | None = None,
                       mode: str = "or", store: SnapshotStore | None = None, version: str | None = None) -> DataFrame:
    """Moves events to the default organization by the AND or OR rule with a creator list."""
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, f"backfill_event_org_{mode}", now, tables_dir)
    if creators is not None:
        version = store_version_with_creators(version, creators)
    done = _done(store, version, "backfill_report")
    if done is not None:
        return done
    creators = creators if creators is not None else Ac.empty_user_ids(spark)
    report, nxt = Ac.backfill_event_org(t.reg_events, Ac.default_org_id(t.organizations), creators, mode, now)
    return store.write_version(version, {"reg_events": nxt, "backfill_report": report})["backfill_report"]


def store_version_with_creators(version: str, creators: DataFrame) -> str:
    """A version label that also depends on the creator list."""
    ids = sorted(r[0] for r in creators.select(creators.columns[0]).distinct().collect())
    digest = hashlib.sha1("\x1f".join(ids).encode("utf-8")).hexdigest()[:8]
    return f"{version}-{digest}"


def staff_admin_batch(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, store: SnapshotStore | None = None,
                      version: str | None = None) -> DataFrame:
    """Applies all requests to add, change and remove staff, in time order; returns the next users.

    Publishes users, organizations and participants in one version, with every
    request's status or reason of refusal.
    """
    t = Tables(spark, tables_dir)
    store, version = _store_version(spark, store, version, "staff_admin_batch", now, tables_dir)
    done = _done(store, version, "users")
    if done is not None:
        return done
    judged = judge_staff_edits(t.staff_edits, t.users, t.organizations, t.auth_accounts, t.reg_events)
    tables = apply_staff_edits(judged, t.users, t.organizations, t.participants, now)
    outcomes = judged.select("request_id", "kind", "action", "target_id", "actor_id", "status")
    return store.write_version(version, tables | {"staff_edit_outcomes": outcomes})["users"]
