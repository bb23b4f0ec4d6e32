"""Edge cases of changes, policies and accounts on small rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.operators.access import authorize_changes
from rosterflow.operators.integrity import constraint_violations
from rosterflow.operators.reports import approx_unique_attendees
from rosterflow.plans import changes as jobs
from rosterflow.plans.store import SnapshotStore
from rosterflow.sources.tables import Tables

NOW = dt.datetime(2025, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2025, 3, 1, 9, 0, tzinfo=dt.timezone.utc)
ORG_A, ORG_B = "00000000-0000-0000-0000-00000000000a", "00000000-0000-0000-0000-00000000000b"


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def world(spark):
    users = frame(spark, schemas.USERS, [
        ("adm-a", "a@x.io", "Admin A", "admin", ORG_A, T0, T0),
        ("ast-a", "b@x.io", "Assistant A", "assistant", ORG_A, T0, T0),
        ("adm-b", "c@x.io", "Admin B", "admin", ORG_B, T0, T0),
        ("cap-a", "d@x.io", "Capital Admin", "Admin", ORG_A, T0, T0),
    ])
    events = frame(spark, schemas.REG_EVENTS, [
        ("ev-a", ORG_A, "adm-a", "Gala", None, None, False, T0, T0),
        ("ev-a-del", ORG_A, "adm-a", "Old", None, None, True, T0, T0),
        ("ev-b", ORG_B, "adm-b", "Fair", None, None, False, T0, T0),
        ("ev-none", None, "adm-a", "Imported", None, None, False, T0, T0),
    ])
    roster = frame(spark, schemas.ROSTER, [
        ("r1", "ev-a", "dni", "00123456", None, None, None, None, None, False, None, T0, "f", 1),
        ("r2", "ev-a", "email", "x@y.io", "Ana", "", "", "", None, False, None, T0, "f", 2),
        ("r3", "ev-a", "dni", "555", "Reg", "r@y.io", "555", "IT", None, True, "p-old", T0, "f", 3),
        ("r4", "ev-b", "name", "Bo", "Bo", None, None, None, None, False, None, T0, "f", 4),
    ])
    return users, events, roster


def req(rid, roster_id, event_id, actor, secs, kind="roster", name=None, email=None, area=None):
    return (rid, kind, roster_id, event_id, actor, name, email, area, T0 + dt.timedelta(seconds=secs))


def test_policy_matrix(spark, world):
    users, events, roster = world
    edits = frame(spark, schemas.EVENT_EDITS, [
        ("e1", "create", "new1", "adm-a", "N", None, None, T0),
        ("e2", "create", "new2", "ast-a", "N", None, None, T0),
        ("e3", "update", "ev-a", "adm-a", "N", None, None, T0),
        ("e4", "update", "ev-a", "adm-b", "N", None, None, T0),
        ("e5", "delete", "ev-a-del", "adm-a", None, None, None, T0),
        ("e6", "delete", "ev-a", "nobody", None, None, None, T0),
        ("e7", "archive", "ev-a", "adm-a", None, None, None, T0),
        ("e8", "update", "ev-none", "adm-a", "N", None, None, T0),
        ("e9", "update", "ev-a", "cap-a", "N", None, None, T0),
    ])
    checkins = frame(spark, schemas.CHECKIN_REQUESTS, [
        req("c1", "r1", "ev-a", "ast-a", 1), req("c2", "r4", "ev-a", "ast-a", 1),
        req("c3", None, "ev-a", "ast-a", 1, "walk_in"), req("c4", None, "ev-b", "ast-a", 1, "walk_in"),
        req("c5", "r1", "ev-a", "nobody", 1),
    ])
    got = {r["request_id"]: r["allowed"] for r in authorize_changes(edits, checkins, users, events, roster).collect()}
    assert got == {"e1": True, "e2": False, "e3": True, "e4": False, "e5": False, "e6": False, "e7": False,
                   "e8": False, "e9": False, "c1": True, "c2": False, "c3": True, "c4": False, "c5": False}


def test_planted_violations_are_all_found(spark, odd):
    t = Tables(spark, odd)
    u = t.users.limit(3).collect()
    planted_users = t.users.unionByName(frame(spark, schemas.USERS, [
        (u[0]["id"], "dup@x.io", "Dup", "owner", "no-such-org", T0, None),
        ("ghost", u[1]["email"], None, "assistant", None, T0, T0),
    ]))
    tables = {n: getattr(t, n) for n in ("organizations", "reg_events", "participants", "roster", "auth_accounts")}
    tables["users"] = planted_users
    got = {(r["table_name"], r["id"], r["rule"]) for r in constraint_violations(tables).collect()}
    for expected in [("users", u[0]["id"], "duplicate_id"), ("users", u[0]["id"], "domain:role"),
                     ("users", u[0]["id"], "missing_parent:organization_id"), ("users", u[0]["id"], "not_null:updated_at"),
                     ("users", "ghost", "not_null:full_name"), ("users", "ghost", "not_null:organization_id"),
                     ("users", "ghost", "duplicate_email"), ("users", "ghost", "missing_parent:id")]:
        assert expected in got


def test_approx_attendees_error_bound(spark, sf01):
    t = Tables(spark, sf01)
    got = {r["organization_id"]: r["approx_attendees"] for r in
           approx_unique_attendees(t.participants, t.reg_events).collect()}
    live = t.reg_events.where("NOT is_deleted AND organization_id IS NOT NULL")
    key = F.lower(F.regexp_replace("email", r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", ""))
    exact = {r["organization_id"]: r["n"] for r in t.participants.join(
        live.select(F.col("id").alias("event_id"), "organization_id"), "event_id").groupBy("organization_id").agg(
        F.count_distinct(key).alias("n")).collect()}
    assert set(got) == set(exact)
    for org, n in exact.items():
        assert abs(got[org] - n) <= 0.05 * n
        if n < 100:
            assert got[org] == n


def test_ingest_rerun_gives_the_same_roster(spark, odd, scratch):
    from rosterflow.plans.ingest import roster_upload_ingest

    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    r1 = roster_upload_ingest(spark, odd, store, "v1").collect()
    first = store.read("roster", "v1").collect()
    r2 = roster_upload_ingest(spark, odd, store, "v1").collect()
    second = store.read("roster", "v1").collect()

    def key(r):
        return (r["event_id"], r["id"])

    assert sorted(first, key=key) == sorted(second, key=key)
    assert sorted(r1) == sorted(r2)
    applied = {r["event_id"] for r in r1 if r["applied"]}
    replaced = [r for r in first if r["event_id"] in applied]
    assert replaced and all(not r["is_registered"] for r in replaced)
    assert store.latest_version("roster") == "v1"


def test_check_in_job_publishes_both_tables(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    out = jobs.check_in_batch(spark, sf001, NOW, store, "v1")
    n = out.where(F.col("status") == "checked_in").count()
    t = Tables(spark, sf001)
    assert store.read("participants", "v1").count() == t.participants.count() + n
    flagged = store.read("roster", "v1").where("is_registered").count() - t.roster.where("is_registered").count()
    assert flagged == n
    assert set(store.committed_versions().first()["tables"]) == {"checkin_outcomes", "participants", "roster"}
