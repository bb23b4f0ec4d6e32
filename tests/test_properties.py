"""Properties on random small tables built by Hypothesis."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterflow import schemas
from rosterflow.operators.access import tenant_access_audit, visible_events, visible_roster

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.sampled_from(["hot", "hot", "hot", "a", "b", None])


orgs = st.sampled_from(["o1", "o2", "o3", None])


@SETTINGS
@given(
    st.lists(st.tuples(orgs, st.sampled_from(["admin", "assistant"])), min_size=1, max_size=8),
    st.lists(st.tuples(orgs, st.booleans()), min_size=1, max_size=10),
    st.lists(st.tuples(st.integers(0, 9), st.booleans()), max_size=30),
)
def test_scoping_never_crosses_tenants(spark, users, events, roster):
    u = spark.createDataFrame([(f"u{i}", f"u{i}@x", "U", r, o, T0, T0) for i, (o, r) in enumerate(users)],
                              schemas.USERS)
    e = spark.createDataFrame([(f"e{i}", o, "u0", "E", None, None, d, T0, T0) for i, (o, d) in enumerate(events)],
                              schemas.REG_EVENTS)
    r = spark.createDataFrame([(f"r{i}", f"e{k % len(events)}", "dni", "1", None, None, None, None, None, reg, None,
                                T0, "f", i) for i, (k, reg) in enumerate(roster)], schemas.ROSTER)
    user_org = {f"u{i}": o for i, (o, _) in enumerate(users)}
    event = {f"e{i}": (o, d) for i, (o, d) in enumerate(events)}
    seen = visible_events(e, u).collect()
    for row in seen:
        o, deleted = event[row["event_id"]]
        assert o is not None and o == user_org[row["principal_id"]] and not deleted
    expected = {(p, ev) for p, po in user_org.items() for ev, (o, d) in event.items()
                if po is not None and o == po and not d}
    assert {(x["principal_id"], x["event_id"]) for x in seen} == expected
    vr = {(x["principal_id"], x["event_id"]): (x["roster_rows"], x["pending"]) for x in
          visible_roster(r, e, u).collect()}
    for (p, ev), (n, pend) in vr.items():
        assert (p, ev) in expected and 0 <= pend <= n
    no_participants = spark.createDataFrame([], schemas.PARTICIPANTS)
    audit = {x["principal_id"]: x for x in tenant_access_audit(u, e, no_participants, r).collect()}
    for p, po in user_org.items():
        mine = [ev for (q, ev) in expected if q == p]
        assert audit[p]["visible_events"] == len(mine)
        assert audit[p]["visible_roster"] == sum(vr.get((p, ev), (0, 0))[0] for ev in mine)
        members = sum(1 for o in user_org.values() if o == po) if po is not None else 1
        assert audit[p]["visible_users"] == members
