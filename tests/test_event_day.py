from collections import Counter

from rosterflow.operators.arrivals import check_in_arrivals
from rosterflow.plans.event_day import event_day_run
from rosterflow.plans.store import SnapshotStore
from rosterflow.sources.tables import Tables


def test_arrivals_take_each_row_once(spark, sf001):
    # Made-up arrivals at a real event.
    t = Tables(spark, sf001)
    event = t.reg_events.where("not is_deleted").join(t.users.selectExpr("organization_id", "id as actor"), "organization_id").first()
    row = dict(event_id=event.id, full_name="", email=None, dni=None, area=None, is_registered=False)
    roster = spark.createDataFrame([{**row, "id": i, "identifier_value": v} for i, v in (("a", "12X"), ("b", " 12x"), ("c", "7"))],
                                   "id string, event_id string, identifier_value string, full_name string, email string, dni string, area string, is_registered boolean")
    arrivals = spark.createDataFrame([(str(i), event.id, actor, v) for i, (actor, v) in enumerate(
        [(event.actor, "12x"), (event.actor, "\t12X"), (event.actor, "12x "), ("nobody", "7"), (event.actor, "8")])],
        "arrival_id string, event_id string, actor_id string, identifier string").selectExpr("*", "timestamp'2026-01-01' as arrived_at")
    got = {r.request_id: (r.status, r.roster_id) for r in check_in_arrivals(arrivals, roster, t.reg_events, t.users).collect()}
    assert got == {"0": ("checked_in", "a"), "1": ("checked_in", "b"), "2": ("not_listed", None), "3": ("not_authorized", None), "4": ("not_listed", None)}


def test_a_day_adds_up_and_runs_once(spark, sf001, scratch):
    store = SnapshotStore(spark, scratch + "/store")
    pages = {r.event_id: r for r in event_day_run(spark, sf001, store=store, version="v").collect()}
    given, day = Tables(spark, sf001), "v-3-day"
    roster, people = store.read("roster", day).collect(), store.read("participants", day).collect()
    count = lambda table, version, status: store.read(table, version).where(f"status = '{status}'").count()
    desk, door = count("checkin_outcomes", "v-2-desk", "checked_in"), count("arrival_outcomes", day, "checked_in")
    assert door > 0
    assert len(people) == given.participants.count() + desk + door + count("walk_in_outcomes", day, "registered")
    assert len({p.id for p in people}) == len(people)
    total, pending, registered = (Counter(r.event_id for r in rows) for rows in (roster, [r for r in roster if not r.is_registered], people))
    assert all((p.total, p.pending, p.registered) == (total[e], pending[e], registered[e]) for e, p in pages.items())
    assert store.latest_version("roster") == day
    again = event_day_run(spark, sf001, store=SnapshotStore(spark, scratch + "/store"), version="v")
    assert {r.event_id: r for r in again.collect()} == pages
