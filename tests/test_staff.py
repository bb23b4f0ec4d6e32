"""Staff changes against a replay, one request at a time, in plain Python."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from helpers import rows_of, spark_rows
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.operators.staff import apply_staff_edits, judge_staff_edits, last_before

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
COLS = schemas.USERS.names
NAMES = ["staff_edits", "users", "organizations", "auth_accounts", "reg_events", "participants"]


def policy(r, users, orgs):
    actor, target, org = users.get(r["actor_id"]), users.get(r["target_id"]), r["organization_id"]
    if actor is None:
        return False
    home = actor["organization_id"] if actor["role"] == "admin" else None
    if r["kind"] == "organization":
        return r["action"] == "update" and home is not None and home == r["target_id"] and home in orgs
    if r["kind"] != "user":
        return False
    if r["action"] == "create":
        return home is not None and org == home
    if target is None or r["action"] not in ("update", "delete"):
        return False
    if r["action"] == "update" and r["actor_id"] == r["target_id"]:
        return r["role"] in (None, target["role"]) and org in (None, target["organization_id"])
    return home is not None and target["organization_id"] == home and (r["action"] == "delete" or org in (None, home))


def replay(t):
    users, orgs = {u["id"]: dict(u) for u in t["users"]}, {o["id"]: o["name"] for o in t["organizations"]}
    emails, creators = {a["id"]: a["email"] for a in t["auth_accounts"]}, {e["created_by"] for e in t["reg_events"]}
    statuses, gone = {}, set()
    for r in sorted({r["request_id"]: r for r in t["staff_edits"]}.values(), key=lambda r: (r["requested_at"], r["request_id"])):
        who, status = r["target_id"], "applied"
        if not policy(r, users, orgs):
            status = "not_authorized"
        elif r["kind"] == "organization":
            orgs[who] = r["name"] if r["name"] is not None else orgs[who]
        elif r["role"] not in (None, "admin", "assistant"):
            status = "bad_role"
        elif r["action"] == "create" and (who in users or who not in emails):
            status = "exists" if who in users else "no_account"
        elif r["action"] == "create":
            users[who] = dict(id=who, email=emails[who], full_name=emails[who] if r["name"] is None else r["name"], role=r["role"] or "assistant",
                              organization_id=r["organization_id"], created_at=NOW, updated_at=NOW)
        elif r["action"] == "delete" and who in creators:
            status = "has_events"
        elif r["action"] == "delete":
            del users[who]
            gone.add(who)
        else:
            given = {"full_name": r["name"], "role": r["role"], "organization_id": r["organization_id"]}
            users[who].update({k: v for k, v in given.items() if v is not None}, updated_at=NOW)
        statuses[r["request_id"]] = status
    return users, orgs, gone, statuses


def check(spark, t):
    df = {n: spark.createDataFrame([tuple(r[c] for c in schemas.TABLES[n].names) for r in t[n]], schemas.TABLES[n]) for n in NAMES}
    judged = judge_staff_edits(*[df[n] for n in NAMES[:5]])
    users, orgs, gone, statuses = replay(t)
    assert {r["request_id"]: r["status"] for r in judged.collect()} == statuses
    after = apply_staff_edits(judged, df["users"], df["organizations"], df["participants"], NOW)
    assert spark_rows(after["users"], COLS) == rows_of(pd.DataFrame(list(users.values()), columns=COLS), COLS)
    assert {r["id"]: r["name"] for r in after["organizations"].collect()} == orgs
    expected = sorted((p["id"], "" if p["registered_by"] in gone else p["registered_by"] or "") for p in t["participants"])
    assert sorted((r["id"], r["registered_by"] or "") for r in after["participants"].collect()) == expected
    return statuses


@pytest.mark.parametrize("where", ["sf001", "sf01"])
def test_equals_a_replay(spark, request, where):
    d = request.getfixturevalue(where)
    assert "applied" in check(spark, {n: pq.read_table(os.path.join(d, n + ".parquet")).to_pylist() for n in NAMES}).values()


def test_people_act_by_the_role_they_were_given(spark):
    """People and requests made up for the test."""
    at = lambda k: NOW - dt.timedelta(days=9) + dt.timedelta(minutes=k)
    person = lambda i, role, org: dict(id=i, email=i + "@x.org", full_name=i, role=role, organization_id=org, created_at=at(0), updated_at=at(0))
    asked = [
        ("b", "create", "c", None, None, "o"), ("a", "update", "b", None, "admin", None), ("b", "create", "c", None, "admin", "o"),
        ("c", "delete", "a", None, None, None), ("a", "update", "b", "B", None, None), ("c", "update", "c", "C", None, None),
        ("b", "delete", "c", None, None, None), ("c", "update", "b", "no", None, None), ("b", "create", "c", "again", None, "o"),
        ("b", "create", "d", None, None, "o"), ("b", "update", "c", None, "chief", None), ("b", "delete", "e", None, None, None), ("c", "update", "e", "no", None, None),
    ]
    edits = [dict(request_id=f"r{k:02}", kind="user", actor_id=a, action=do, target_id=t, name=n, role=r, organization_id=o, requested_at=at(k))
             for k, (a, do, t, n, r, o) in enumerate(asked)]
    edits.append(edits[0] | dict(request_id="r99", kind="organization", action="update", target_id="o", name="New", requested_at=at(99)))
    t = dict(
        staff_edits=edits + edits[:2], users=[person("a", "admin", "o"), person("b", "assistant", "o"), person("e", "assistant", "o")],
        organizations=[dict(id="o", name="Old", created_at=at(0))], auth_accounts=[dict(id="c", email="c@x.org", raw_user_meta_data=None, created_at=at(0))],
        reg_events=[dict.fromkeys(schemas.REG_EVENTS.names) | dict(id="v", created_by="e")],
        participants=[dict.fromkeys(schemas.PARTICIPANTS.names) | dict(id=f"p{i}", registered_by=i) for i in "abc"],
    )
    assert list(check(spark, t).values()) == [
        "not_authorized", "applied", "applied", "applied", "not_authorized", "applied", "applied", "not_authorized", "applied",
        "no_account", "bad_role", "has_events", "not_authorized", "applied"]
    check(spark, t | dict(staff_edits=[], participants=[]))


def test_last_values_before_a_row_span_tasks(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i, i if i % 10 == 0 else None) for i in range(500)]
    got = last_before(spark.createDataFrame(rows, "k string, i int, v int").repartition(5).withColumn("o", F.col("i")), "k", "o", ["v"])
    expected = {i: max((w for l, j, w in rows if l == k and j < i and w is not None), default=None) for k, i, _ in rows}
    assert {r["i"]: r["v"] for r in got.collect()} == expected
