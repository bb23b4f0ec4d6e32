"""Row-level listings and lookups: pending rosters, display rows, badges, cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import (
    area_label, contact_label, display_name, escape_html, first_name, initials,
)
from rosterflow.functions.time import date_label, relative_time
from rosterflow.operators.access import active_events, scoped_events
from rosterflow.operators.ordering import rank_within


def pending_roster(roster: DataFrame) -> DataFrame:
    """Roster rows not yet checked in, of every event (scoping is a separate job)."""
    return roster.where(~F.col("is_registered"))


def event_participants(participants: DataFrame, event_ids: DataFrame) -> DataFrame:
    """Participants of the given events (``event_ids`` has a column event_id)."""
    return participants.join(event_ids.select("event_id").distinct(), "event_id", "left_semi")


def event_roster(roster: DataFrame, event_ids: DataFrame) -> DataFrame:
    """The whole roster of the given events (``event_ids`` has a column event_id)."""
    return roster.join(event_ids.select("event_id").distinct(), "event_id", "left_semi")


def event_roster_listing(roster: DataFrame) -> DataFrame:
    """Every event's pending roster as escaped display rows, newest upload first.

    Output: roster_id, event_id, display_name, contact_label, area_label, position.
    """
    rows = pending_roster(roster).select(
        "id", "event_id", "uploaded_at",
        escape_html(display_name()).alias("display_name"),
        escape_html(contact_label()).alias("contact_label"),
        escape_html(area_label()).alias("area_label"),
    )
    ranked = rank_within(rows, ["event_id"], [F.col("uploaded_at").desc_nulls_last(), F.col("id").asc()],
                         "position", "int")
    return ranked.select(F.col("id").alias("roster_id"), "event_id", "display_name", "contact_label",
                         "area_label", "position")


def participant_listing(participants: DataFrame, now, zone: str = "UTC") -> DataFrame:
    """Every event's participants newest first, with escaped name and relative time.

    Output: participant_id, event_id, name_label, time_label, position.
    """
    rows = participants.select(
        "id", "event_id", "registered_at",
        escape_html("full_name").alias("name_label"),
        relative_time(F.col("registered_at"), now, zone, "participant").alias("time_label"),
    )
    ranked = rank_within(rows, ["event_id"], [F.col("registered_at").desc_nulls_last(), F.col("id").asc()],
                         "position", "int")
    return ranked.select(F.col("id").alias("participant_id"), "event_id", "name_label", "time_label", "position")


def event_lookup(reg_events: DataFrame, event_ids: DataFrame) -> DataFrame:
    """Resolves event ids to live events; missing or soft-deleted ids are not found.

    ``event_ids`` has a column ``event_id``. Output: event_id, found, name, date_label.
    """
    live = active_events(reg_events).select(
        F.col("id").alias("event_id"), "name", date_label("event_date").alias("date_label"),
        F.lit(True).alias("found"),
    )
    return event_ids.select("event_id").distinct().join(live, "event_id", "left").select(
        "event_id", F.coalesce("found", F.lit(False)).alias("found"), "name", "date_label"
    )


def row_lookup(table: DataFrame, ids: DataFrame, key: str, columns) -> DataFrame:
    """Resolves each distinct id to its one row of ``table`` (a missing row gives nulls).

    Output: ``key``, found, then ``columns`` of the row.
    """
    rows = table.select(F.col("id").alias(key), *columns, F.lit(True).alias("found"))
    return ids.select(key).where(F.col(key).isNotNull()).distinct().join(rows, key, "left").select(
        key, F.coalesce("found", F.lit(False)).alias("found"), *columns
    )


def events_by_creator(reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Events with a known creator, soft-deleted ones included. Output: user_id, event_id, is_deleted."""
    creators = users.select(F.col("id").alias("user_id"))
    return reg_events.select(F.col("created_by").alias("user_id"), F.col("id").alias("event_id"),
                             "is_deleted").join(creators, "user_id", "left_semi")


def user_badges(users: DataFrame, organizations: DataFrame) -> DataFrame:
    """Avatar initials, greeting first name and organization name of every user."""
    orgs = organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("organization_name"))
    return users.join(orgs, "organization_id", "left").select(
        F.col("id").alias("user_id"), initials("full_name").alias("initials"),
        first_name("full_name").alias("first_name"), "organization_name",
    )


def event_cards(reg_events: DataFrame, now, zone: str = "UTC") -> DataFrame:
    """Dashboard cards of every tenant's live events: escaped name, date and creation labels.

    Output: event_id, name_label, date_label, created_label.
    """
    return scoped_events(reg_events).select(
        F.col("id").alias("event_id"),
        escape_html("name").alias("name_label"),
        date_label("event_date").alias("date_label"),
        relative_time(F.col("created_at"), now, zone, "event").alias("created_label"),
    )
