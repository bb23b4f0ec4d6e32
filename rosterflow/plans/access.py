"""Jobs: tenant scoping, access audits and the change policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import access as A
from rosterflow.sources.tables import Tables


def acting_principals(t: Tables) -> DataFrame:
    """Distinct actors of check-in requests, event edits, searches and uploads."""
    ids = None
    for df in (t.checkin_requests, t.event_edits, t.search_terms, t.upload_files):
        part = df.select(F.col("actor_id").alias("principal_id"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def principal_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization, role and admin flag of every acting principal."""
    t = Tables(spark, tables_dir)
    return A.principal_context(t.users, acting_principals(t))


def visible_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, its own organization."""
    t = Tables(spark, tables_dir)
    return A.visible_organizations(t.organizations, t.users)


def visible_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the profiles it may read."""
    return A.visible_users(Tables(spark, tables_dir).users)


def visible_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the live events of its organization."""
    t = Tables(spark, tables_dir)
    return A.visible_events(t.reg_events, t.users)


def visible_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and visible event, the participant rows it may read."""
    t = Tables(spark, tables_dir)
    return A.visible_participants(t.participants, t.reg_events, t.users)


def visible_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and visible event, the roster and pending rows it may read."""
    t = Tables(spark, tables_dir)
    return A.visible_roster(t.roster, t.reg_events, t.users)


def tenant_access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, counts of everything tenant scoping lets it read."""
    t = Tables(spark, tables_dir)
    return A.tenant_access_audit(t.users, t.reg_events, t.participants, t.roster)


def authorize_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed or denied, for every requested event edit and check-in."""
    t = Tables(spark, tables_dir)
    return A.authorize_changes(t.event_edits, t.checkin_requests, t.users, t.reg_events, t.roster)


def event_user_org_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each (event, actor) pair of check-in requests shares an organization."""
    t = Tables(spark, tables_dir)
    return A.event_user_org_match(t.checkin_requests, t.reg_events, t.users)


def users_with_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with its organization's name."""
    t = Tables(spark, tables_dir)
    return A.users_with_org(t.users, t.organizations)


def authorize_staff_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed or denied for every requested change to staff profiles and organizations."""
    t = Tables(spark, tables_dir)
    return A.authorize_staff_changes(t.staff_edits, t.users, t.organizations)
