"""What the members of large organizations are shown."""

import glob
import os

import pytest

from rosterflow.operators import access


@pytest.fixture()
def shuffled(spark):
    """Joins are shuffled, as for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def organization(spark, events, members):
    return (
        spark.range(events).selectExpr("sha1(string(id)) as id", "if(id = 0, null, 'o') as organization_id", "id = 1 as is_deleted"),
        spark.range(members).selectExpr("sha1(concat('u', id)) as id", "if(id = 0, null, 'o') as organization_id"),
    )


def test_blocks_lose_and_repeat_no_pair(spark, monkeypatch):
    monkeypatch.setattr(access, "BLOCK_ROWS", 3)
    events, users = organization(spark, 22, 12)
    rows = [tuple(r) for r in access.visible_events(events, users).collect()]
    shown = [r.id for r in events.where("organization_id = 'o' and not is_deleted").collect()]
    assert sorted(rows) == sorted((u.id, e) for u in users.where("organization_id = 'o'").collect() for e in shown)


def test_written_pairs_take_little_room(spark, scratch, shuffled):
    events, users = organization(spark, 40_000, 30)
    path = os.path.join(scratch, "pairs")
    access.visible_events(events, users).write.parquet(path)
    assert spark.read.parquet(path).count() == 39_998 * 29
    assert sum(map(os.path.getsize, glob.glob(f"{path}/*.parquet"))) < 8 * 39_998 * 29


def test_every_member_gets_an_events_roster_counts(spark, monkeypatch):
    monkeypatch.setattr(access, "BLOCK_ROWS", 3)
    events, users = organization(spark, 22, 12)
    roster = events.selectExpr("id as event_id", "explode(sequence(1, 2)) as n", "n = 1 as is_registered")
    rows = access.visible_roster(roster, events, users).collect()
    assert sorted((r.principal_id, r.event_id) for r in rows) == sorted(map(tuple, access.visible_events(events, users).collect()))
    assert {(r.roster_rows, r.pending) for r in rows} == {(2, 1)}


def test_every_member_gets_an_events_participant_count(spark, monkeypatch):
    monkeypatch.setattr(access, "BLOCK_ROWS", 3)
    events, users = organization(spark, 22, 12)
    participants = events.selectExpr("id as event_id", "explode(sequence(1, 2)) as n", "n = 1 as is_registered")
    rows = access.visible_participants(participants, events, users).collect()
    assert sorted((r.principal_id, r.event_id) for r in rows) == sorted(map(tuple, access.visible_events(events, users).collect()))
    assert {r.participants for r in rows} == {2}


def counted_pairs_size(spark, scratch, visible, rows_columns):
    """Bytes that an organization's 2,000 events take with their counts, for each of 900 members."""
    events, users = organization(spark, 2000, 900)
    rows = events.selectExpr("id as event_id", "explode(sequence(1, 1 + abs(hash(id)) % 90)) as n", *rows_columns)
    path = os.path.join(scratch, "counted")
    visible(rows, events, users).write.parquet(path)
    assert spark.read.parquet(path).count() == 1998 * 899
    return sum(map(os.path.getsize, glob.glob(f"{path}/*.parquet")))


def test_roster_counts_of_all_members_take_little_room(spark, scratch, shuffled):
    assert counted_pairs_size(spark, scratch, access.visible_roster, ["n % 3 = 0 as is_registered"]) < 1998 * 899


def test_participant_counts_of_all_members_take_little_room(spark, scratch, shuffled):
    assert counted_pairs_size(spark, scratch, access.visible_participants, []) < 1998 * 899
