"""Jobs: dashboards, counts and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import reports as R
from rosterflow.operators.history import row_history
from rosterflow.operators.people import people_directory as directory
from rosterflow.sources.tables import Tables


def event_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tenant's dashboard: live events newest first with checked-in and pending counts."""
    t = Tables(spark, tables_dir)
    return R.event_dashboard(t.reg_events, t.participants, t.roster)


def active_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live events per organization with its count label."""
    t = Tables(spark, tables_dir)
    return R.active_event_count(t.organizations, t.reg_events)


def registered_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant rows per event."""
    t = Tables(spark, tables_dir)
    return R.registered_count(t.reg_events, t.participants)


def pending_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending roster rows per event."""
    t = Tables(spark, tables_dir)
    return R.pending_count(t.reg_events, t.roster)


def roster_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster size, pending part and roster presence per event."""
    t = Tables(spark, tables_dir)
    return R.roster_totals(t.reg_events, t.roster)


def org_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, its organization's name and event count."""
    t = Tables(spark, tables_dir)
    return R.org_event_counts(t.users, t.organizations, t.reg_events)


def attendance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show-up rate per live event with a roster."""
    t = Tables(spark, tables_dir)
    return R.attendance_rate(t.reg_events, t.roster, t.participants)


def checkin_arrivals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per event per UTC hour."""
    return R.checkin_arrivals_hourly(Tables(spark, tables_dir).participants)


def roster_duplicate_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People listed more than once in an event's roster."""
    return R.roster_duplicate_identifiers(Tables(spark, tables_dir).roster)


def org_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity line per tenant."""
    t = Tables(spark, tables_dir)
    return R.org_activity_summary(t.organizations, t.users, t.reg_events, t.roster, t.participants)


def desk_staff_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per desk staff member."""
    t = Tables(spark, tables_dir)
    return R.desk_staff_activity(t.participants, t.users)


def approx_unique_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct attendees per tenant."""
    t = Tables(spark, tables_dir)
    return R.approx_unique_attendees(t.participants, t.reg_events)


def roster_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, roster rows with unknown identifiers, missing names, bad emails or bad DNIs."""
    return R.roster_quality_report(Tables(spark, tables_dir).roster)


def people_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every roster and participant row of each tenant."""
    t = Tables(spark, tables_dir)
    return directory(t.roster, t.participants, t.reg_events)


def roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every roster row, with the time it was valid."""
    t = Tables(spark, tables_dir)
    return row_history(t.roster, t.change_log)
