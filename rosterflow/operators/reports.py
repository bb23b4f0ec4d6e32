"""Counts and activity reports over events, rosters and participants.

Each child table is aggregated per event first (partial aggregation runs
before the shuffle, so a large event costs one partial row per task), and only
the per-event results are joined to events, tenants or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import count_label, unicode_trim
from rosterflow.operators.access import active_events, scoped_events
from rosterflow.operators.ordering import rank_within


def _zero():
    return F.lit(0).cast("long")


def registered_per_event(participants: DataFrame) -> DataFrame:
    """Participant rows per event, walk-ins and repeated people included."""
    return participants.groupBy("event_id").agg(F.count(F.lit(1)).alias("registered"))


def roster_per_event(roster: DataFrame) -> DataFrame:
    """Roster rows and pending (not checked-in) rows per event."""
    return roster.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~F.col("is_registered")).alias("pending")
    )


def event_dashboard(reg_events: DataFrame, participants: DataFrame, roster: DataFrame) -> DataFrame:
    """Every tenant's dashboard: live events newest first with checked-in and pending counts.

    One job for all tenants: one aggregate per child table, two outer joins.
    Output: organization_id, event_id, name, registered, pending, position.
    """
    ev = scoped_events(reg_events).select(
        "organization_id", F.col("id").alias("event_id"), "name", "created_at", F.col("id").alias("id")
    )
    counted = (
        ev.join(registered_per_event(participants), "event_id", "left")
        .join(roster_per_event(roster).select("event_id", "pending"), "event_id", "left")
        .withColumn("registered", F.coalesce("registered", _zero()))
        .withColumn("pending", F.coalesce("pending", _zero()))
    )
    ranked = rank_within(counted, ["organization_id"],
                         [F.col("created_at").desc_nulls_last(), F.col("id").asc()], "position", "long")
    return ranked.select("organization_id", "event_id", "name", "registered", "pending", "position")


def event_pages(reg_events: DataFrame, participants: DataFrame, roster: DataFrame) -> DataFrame:
    """Per visible event, what its page shows: name, date in words, roster size, pending and checked-in people.

    Output: event_id, name, date_label ('March 5, 2025'), total, pending, registered.
    """
    events = scoped_events(reg_events).select(F.col("id").alias("event_id"), "name", F.date_format("event_date", "MMMM d, yyyy").alias("date_label"))
    counted = events.join(roster_per_event(roster), "event_id", "left").join(registered_per_event(participants), "event_id", "left")
    return counted.select("event_id", "name", "date_label", *[F.coalesce(c, _zero()).alias(c) for c in ("total", "pending", "registered")])


def registered_count(reg_events: DataFrame, participants: DataFrame) -> DataFrame:
    """Participant rows per event of ``reg_events`` (deleted included), 0 when none."""
    return (
        reg_events.select(F.col("id").alias("event_id"))
        .join(registered_per_event(participants), "event_id", "left")
        .select("event_id", F.coalesce("registered", _zero()).alias("registered"))
    )


def pending_count(reg_events: DataFrame, roster: DataFrame) -> DataFrame:
    """Pending roster rows per event (deleted included), 0 when none."""
    return roster_totals(reg_events, roster).select("event_id", "pending")


def roster_totals(reg_events: DataFrame, roster: DataFrame) -> DataFrame:
    """Per event: roster size, pending part and whether a roster exists."""
    return (
        reg_events.select(F.col("id").alias("event_id"))
        .join(roster_per_event(roster), "event_id", "left")
        .select(
            "event_id",
            F.coalesce("total", _zero()).alias("total"),
            F.coalesce("pending", _zero()).alias("pending"),
            (F.coalesce("total", _zero()) > 0).alias("has_roster"),
        )
    )


def active_event_count(organizations: DataFrame, reg_events: DataFrame) -> DataFrame:
    """Live events per organization, with the count label ('1 event', 'N events')."""
    per_org = active_events(reg_events).groupBy("organization_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        organizations.select(F.col("id").alias("organization_id"))
        .join(per_org, "organization_id", "left")
        .select("organization_id", F.coalesce("n", _zero()).alias("active_events"))
        .withColumn("label", count_label("active_events", "event"))
    )


def org_event_counts(users: DataFrame, organizations: DataFrame, reg_events: DataFrame) -> DataFrame:
    """Per user: its organization's name and event count, soft-deleted events included."""
    per_org = reg_events.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    orgs = organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("organization_name"))
    return (
        users.select(F.col("id").alias("user_id"), "organization_id")
        .join(orgs, "organization_id", "left")
        .join(per_org, "organization_id", "left")
        .select("user_id", "organization_id", "organization_name", F.coalesce("n", _zero()).alias("event_count"))
    )


def attendance_rate(reg_events: DataFrame, roster: DataFrame, participants: DataFrame) -> DataFrame:
    """Per live event with a roster: size, checked in, walk-ins and show-up rate.

    A walk-in is a participant no roster row links to.
    Output: event_id, roster_rows, checked_in, walk_ins, rate.
    """
    per_event = roster.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("roster_rows"), F.count_if(F.col("is_registered")).alias("checked_in")
    )
    links = roster.where(F.col("registered_participant_id").isNotNull()).select(
        F.col("registered_participant_id").alias("id")
    )
    walk_ins = participants.join(links, "id", "left_anti").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("walk_ins")
    )
    return (
        active_events(reg_events).select(F.col("id").alias("event_id"))
        .join(per_event, "event_id")
        .join(walk_ins, "event_id", "left")
        .select(
            "event_id", "roster_rows", "checked_in",
            F.coalesce("walk_ins", _zero()).alias("walk_ins"),
            (F.col("checked_in").cast("double") / F.col("roster_rows").cast("double")).alias("rate"),
        )
    )


def utc_hour(ts) -> "F.Column":
    """Start of the UTC hour of an instant, whatever the session time zone."""
    hour_us = 3600 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour_us)).cast("long") * F.lit(hour_us))


def checkin_arrivals_hourly(participants: DataFrame) -> DataFrame:
    """Check-ins per event per UTC hour. Output: event_id, hour, arrivals."""
    return participants.groupBy("event_id", utc_hour(F.col("registered_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def roster_duplicate_identifiers(roster: DataFrame) -> DataFrame:
    """People listed more than once in an event's roster, by trimmed lower-cased identifier.

    Output: event_id, identifier_type, identifier_key, rows, pending.
    """
    return (
        roster.where(F.col("identifier_value") != "Unknown")
        .withColumn("identifier_key", F.lower(unicode_trim("identifier_value")))
        .groupBy("event_id", "identifier_type", "identifier_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_registered")).alias("pending"))
        .where(F.col("rows") >= 2)
    )


def org_activity_summary(organizations: DataFrame, users: DataFrame, reg_events: DataFrame,
                         roster: DataFrame, participants: DataFrame) -> DataFrame:
    """One activity line per tenant: staff, admins, events, roster, pending and participants."""
    staff = users.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("role") == "admin").alias("admins")
    )
    live = active_events(reg_events).select(F.col("id").alias("event_id"), "organization_id")
    events = reg_events.groupBy("organization_id").agg(
        F.count_if(~F.col("is_deleted")).alias("active_events"),
        F.count_if(F.col("is_deleted")).alias("deleted_events"),
    )
    children = (
        live.join(roster_per_event(roster), "event_id", "left")
        .join(registered_per_event(participants), "event_id", "left")
        .groupBy("organization_id")
        .agg(F.sum("total").alias("roster_rows"), F.sum("pending").alias("pending"),
             F.sum("registered").alias("participants"))
    )
    out = organizations.select(F.col("id").alias("organization_id"))
    for part in (staff, events, children):
        out = out.join(part, "organization_id", "left")
    cols = ["users", "admins", "active_events", "deleted_events", "roster_rows", "pending", "participants"]
    return out.select("organization_id", *[F.coalesce(F.col(c), _zero()).cast("long").alias(c) for c in cols])


def desk_staff_activity(participants: DataFrame, users: DataFrame) -> DataFrame:
    """Per desk staff member: registrations, distinct events, first and last check-in."""
    per_staff = (
        participants.where(F.col("registered_by").isNotNull())
        .groupBy(F.col("registered_by").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("registrations"),
             F.count_distinct("event_id").alias("events"),
             F.min("registered_at").alias("first_at"), F.max("registered_at").alias("last_at"))
    )
    names = users.select(F.col("id").alias("user_id"), F.col("full_name").alias("staff_name"))
    return per_staff.join(names, "user_id", "left").select(
        "user_id", "staff_name", "registrations", "events", "first_at", "last_at"
    )


def approx_unique_attendees(participants: DataFrame, reg_events: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per tenant, an estimate of distinct attendees by trimmed lower-cased email.

    A theta sketch of ``2 ** log_entries`` hashes per tenant, merged from
    partial ones so that no email is shuffled. Counts below that size are
    exact; above, the relative error is about ``2 ** (-log_entries / 2)``.
    Output: organization_id, approx_attendees.
    """
    ev = scoped_events(reg_events).select(F.col("id").alias("event_id"), "organization_id")
    keys = participants.select("event_id", F.lower(unicode_trim("email")).alias("k")).join(ev, "event_id")
    # Sketches pass over empty strings, which count here like any other email.
    sketch = F.theta_sketch_agg(F.concat("k", F.lit(" ")), log_entries)
    return keys.groupBy("organization_id").agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_attendees"))


def roster_quality_report(roster: DataFrame) -> DataFrame:
    """Per event with a roster, how many rows the desk will struggle with.

    rows; unknown_identifier (identifier 'Unknown'); missing_name (blank full
    name); bad_email (a non-blank email that, trimmed, is not well formed by
    the walk-in rule); dni_not_digits (a non-blank identity number that,
    trimmed, holds anything but ASCII digits). Blank means null or ''.
    """
    from rosterflow.functions.text import is_blank
    from rosterflow.operators.changes import EMAIL_SHAPE

    email = unicode_trim(F.col("email"))
    dni = unicode_trim(F.col("dni"))
    return roster.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("identifier_value") == "Unknown").alias("unknown_identifier"),
        F.count_if(is_blank("full_name")).alias("missing_name"),
        F.count_if(~is_blank("email") & ~email.rlike(EMAIL_SHAPE)).alias("bad_email"),
        F.count_if(~is_blank("dni") & ~dni.rlike(r"^[0-9]+$")).alias("dni_not_digits"),
    )
