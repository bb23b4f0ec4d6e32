"""Jobs: listings, lookups, badges and dashboard cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import listings as Li
from rosterflow.operators import ordering as O
from rosterflow.operators.access import active_events as _active
from rosterflow.plans.params import DEFAULT_NOW, DEFAULT_ZONE
from rosterflow.sources.tables import Tables


def pending_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows not yet checked in, of every event."""
    return Li.pending_roster(Tables(spark, tables_dir).roster).select(
        F.col("id").alias("roster_id"), "event_id", "identifier_value"
    )


def event_roster_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's pending roster as display rows, newest upload first."""
    return Li.event_roster_listing(Tables(spark, tables_dir).roster)


def participant_listing(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every event's participants newest first, with relative check-in times."""
    return Li.participant_listing(Tables(spark, tables_dir).participants, now, zone)


def roster_sort(spark: SparkSession, tables_dir: str, key: str = "name", direction: str = "asc") -> DataFrame:
    """Each event's pending roster in a desk sort order."""
    return O.roster_sort(Li.pending_roster(Tables(spark, tables_dir).roster), key, direction)


def participant_sort(spark: SparkSession, tables_dir: str, key: str = "time", direction=None) -> DataFrame:
    """Each event's participants in a desk sort order."""
    return O.participant_sort(Tables(spark, tables_dir).participants, key, direction)


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-first positions of events per tenant and of participants and roster rows per event."""
    t = Tables(spark, tables_dir)
    return O.newest_first_all(t.reg_events, t.participants, t.roster)


def active_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that are not soft-deleted."""
    return _active(Tables(spark, tables_dir).reg_events).select(
        F.col("id").alias("event_id"), "organization_id", "name"
    )


def event_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event id named by desk requests and searches, resolved to a live event."""
    t = Tables(spark, tables_dir)
    ids = t.checkin_requests.select("event_id").unionByName(t.search_terms.select("event_id"))
    return Li.event_lookup(t.reg_events, ids)


def events_by_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's created events."""
    t = Tables(spark, tables_dir)
    return Li.events_by_creator(t.reg_events, t.users)


def row_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster id named by check-in requests, resolved to its roster row."""
    t = Tables(spark, tables_dir)
    return Li.row_lookup(t.roster, t.checkin_requests, "roster_id",
                         ["event_id", "identifier_value", "is_registered"])


def user_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initials, first name and organization of every user."""
    t = Tables(spark, tables_dir)
    return Li.user_badges(t.users, t.organizations)


def event_cards(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Dashboard cards of every tenant's live events."""
    return Li.event_cards(Tables(spark, tables_dir).reg_events, now, zone)
