import collections

import pytest

from rosterflow.operators.people import people_directory
from rosterflow.plans import reports
from rosterflow.sources.tables import Tables


def brute_force(t):
    """People by repeated merging of rows that share a key, over small tables."""
    org = {e.id: e.organization_id for e in t.reg_events.collect()}
    rows = [("roster", r) for r in t.roster.collect()] + [("participant", r) for r in t.participants.collect()]
    rows = [(s, r, org[r.event_id]) for s, r in rows if org.get(r.event_id)]
    there = {(o, r.id) for s, r, o in rows if s == "participant"}
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i, (source, r, o) in enumerate(rows):
        email = (r.email or "").lower().strip()
        link = r.id if source == "participant" else r.registered_participant_id
        keys = [("e", email if not email.endswith("@temp.com") else ""), ("d", "".join(c for c in r.dni or "" if c.isascii() and c.isalnum()).lower()),
                ("p", link if (o, link) in there else "")]
        for k in [(o, *k) for k in keys if k[1]]:
            a, b = root(i), root(first.setdefault(k, i))
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for i, (_, r, _) in enumerate(rows):
        members[root(i)].append(r.id)
    return sorted((s, r.id, o, min(members[root(i)])) for i, (s, r, o) in enumerate(rows))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_people_are_those_that_merging_finds(spark, request, where):
    folder = request.getfixturevalue(where)
    assert sorted(map(tuple, reports.people_directory(spark, folder).collect())) == brute_force(Tables(spark, folder))


def test_links_and_placeholders(spark):
    # Made-up people.
    events = spark.createDataFrame([("e1", "o1"), ("e2", "o1"), ("e3", "o2"), ("e4", None)], "id string, organization_id string")
    roster = spark.createDataFrame(
        [("r1", "e1", " Ana@x.org", "1.2-3", None), ("r2", "e2", None, "123", None), ("r3", "e3", "ana@x.org", None, None), ("r4", "e1", "9@temp.com", "", "p1"),
         ("r5", "e1", "9@temp.com", None, "gone"), ("r6", "e2", None, None, "gone"), ("r7", "e4", "ana@x.org", None, None)],
        "id string, event_id string, email string, dni string, registered_participant_id string")
    participants = spark.createDataFrame([("p1", "e2", "ANA@x.org\u00a0", None)], "id string, event_id string, email string, dni string")
    people = {r.row_id: r.person_id for r in people_directory(roster, participants, events).collect()}
    assert people == {"r1": "p1", "r2": "p1", "r4": "p1", "p1": "p1", "r3": "r3", "r5": "r5", "r6": "r6"}
