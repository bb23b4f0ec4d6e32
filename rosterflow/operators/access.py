"""Tenant scoping: who may read and change which rows.

A principal sees its own organization; members see each other; events are
visible to members of the event's organization unless soft-deleted (for admins
too); participants and roster rows are visible through a visible event. Every
operator takes a table of principals, so one job serves a single desk user or
an audit of all users at once.

Every join is left to the planner, whose adaptive execution broadcasts a side
only once its measured size is small and otherwise shuffles it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN = "admin"
# Events, and members, of an organization in one block, about. The ids of so many members fit a compressor's window.
BLOCK_ROWS = 1000


def is_admin(role_col) -> "F.Column":
    """Admin flag: role exactly 'admin'; unknown principals are never admins."""
    return F.coalesce(role_col == F.lit(ADMIN), F.lit(False))


def principal_context(users: DataFrame, principal_ids: DataFrame) -> DataFrame:
    """Resolves principals to organization, role and admin flag.

    ``principal_ids`` has a column ``principal_id``. Unknown principals get a
    null organization and role and are not admins.
    Output: principal_id, organization_id, role, is_admin.
    """
    u = users.select(F.col("id").alias("principal_id"), "organization_id", "role")
    return (
        principal_ids.select("principal_id").distinct()
        .join(u, "principal_id", "left")
        .select("principal_id", "organization_id", "role", is_admin(F.col("role")).alias("is_admin"))
    )


def active_events(reg_events: DataFrame) -> DataFrame:
    """Events that are not soft-deleted."""
    return reg_events.where(~F.col("is_deleted"))


def scoped_events(reg_events: DataFrame) -> DataFrame:
    """Events that scoping can show anyone: live and owned by an organization."""
    return active_events(reg_events).where(F.col("organization_id").isNotNull())


def visible_organizations(organizations: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, its own organization row. Output: principal_id, organization_id, name."""
    orgs = organizations.select(F.col("id").alias("organization_id"), "name")
    return users.select(F.col("id").alias("principal_id"), "organization_id").join(orgs, "organization_id").select(
        "principal_id", "organization_id", "name"
    )


def visible_users(users: DataFrame) -> DataFrame:
    """Per user, the profiles it may read: same organization, or itself.

    The result is by definition every pair within an organization; it is
    produced by an equi-join on the organization, never a cartesian product.
    Output: principal_id, user_id.
    """
    p = users.select(F.col("id").alias("principal_id"), F.col("organization_id").alias("org"))
    members = users.where(F.col("organization_id").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("organization_id").alias("org")
    )
    same_org = p.join(members, "org").select("principal_id", "user_id")
    self_only = p.where(F.col("org").isNull()).select("principal_id", F.col("principal_id").alias("user_id"))
    return same_org.unionByName(self_only)


def _shown_to_members(events: DataFrame | None, reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Every event that scoping can show, with each member of its organization.

    ``events`` (one row per event_id) picks events and adds its columns.

    An organization's events and members are dealt into blocks, and each pair
    of blocks is joined on its own: a large organization is spread over many
    tasks. A written result stays small: an event's columns keep their values
    for all members of a block, and the block's members recur event by event.
    """
    n = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ev = scoped_events(reg_events).select(F.col("id").alias("event_id"), F.col("organization_id").alias("org"))
    u = users.where(F.col("organization_id").isNotNull()).select(
        F.col("id").alias("principal_id"), F.col("organization_id").alias("org")
    )

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("org").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "org").withColumn(f"{own}_block", F.pmod(F.xxhash64(key), F.col(own)).cast("int")).withColumn(
            f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop(own, other)

    sizes = blocks(ev, "_events").join(blocks(u, "_members"), "org")
    keys = ["org", "_events_block", "_members_block"]
    members = dealt(u, "principal_id", "_members", "_events").repartition(n, *keys)
    shown = dealt(ev if events is None else events.join(ev, "event_id"), "event_id", "_events", "_members")
    return shown.hint("merge").join(members, keys)  # rows come in the order of the left side


def visible_events(reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, the live events of its organization. Output: principal_id, event_id."""
    return _shown_to_members(None, reg_events, users).select("principal_id", "event_id")


def visible_participants(participants: DataFrame, reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Per user and visible event with participants, their count.

    Output: principal_id, event_id, participants.
    """
    per_event = participants.groupBy("event_id").agg(F.count(F.lit(1)).alias("participants"))
    return _shown_to_members(per_event, reg_events, users).select("principal_id", "event_id", "participants")


def visible_roster(roster: DataFrame, reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Per user and visible event with a roster, its rows and pending rows.

    Output: principal_id, event_id, roster_rows, pending.
    """
    per_event = roster.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("roster_rows"), F.count_if(~F.col("is_registered")).alias("pending")
    )
    return _shown_to_members(per_event, reg_events, users).select(
        "principal_id", "event_id", "roster_rows", "pending"
    )


def tenant_access_audit(users: DataFrame, reg_events: DataFrame, participants: DataFrame,
                        roster: DataFrame) -> DataFrame:
    """Per user, how many users, events, participants and roster rows scoping shows it.

    Everything is counted per event, then per organization, and only then joined
    to users, so no user-by-row pairs are ever formed.
    Output: principal_id, visible_users, visible_events, visible_participants, visible_roster.
    """
    ev = scoped_events(reg_events).select(F.col("id").alias("event_id"), "organization_id")
    p_ev = participants.groupBy("event_id").agg(F.count(F.lit(1)).alias("np"))
    r_ev = roster.groupBy("event_id").agg(F.count(F.lit(1)).alias("nr"))
    per_org = (
        ev.join(p_ev, "event_id", "left").join(r_ev, "event_id", "left")
        .groupBy("organization_id")
        .agg(F.count(F.lit(1)).alias("visible_events"),
             F.coalesce(F.sum("np"), F.lit(0)).alias("visible_participants"),
             F.coalesce(F.sum("nr"), F.lit(0)).alias("visible_roster"))
    )
    members = users.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("members")
    )
    zero = F.lit(0).cast("long")
    return (
        users.select(F.col("id").alias("principal_id"), "organization_id")
        .join(members, "organization_id", "left")
        .join(per_org, "organization_id", "left")
        .select(
            "principal_id",
            F.when(F.col("organization_id").isNull(), F.lit(1).cast("long"))
            .otherwise(F.coalesce("members", zero)).cast("long").alias("visible_users"),
            F.coalesce("visible_events", zero).cast("long").alias("visible_events"),
            F.coalesce("visible_participants", zero).cast("long").alias("visible_participants"),
            F.coalesce("visible_roster", zero).cast("long").alias("visible_roster"),
        )
    )


def authorize_changes(event_edits: DataFrame, checkin_requests: DataFrame, users: DataFrame,
                      reg_events: DataFrame, roster: DataFrame) -> DataFrame:
    """Labels each requested change allowed or denied by the policy matrix; default deny.

    Event creation needs an admin with an organization, which the event goes to; updates and deletes need an admin of the
    event's organization on a live event. A check-in (participant insert and,
    for roster check-ins, roster update) needs a member of the organization of
    a live target event; a roster check-in also needs the roster row to belong
    to an event of that organization. Null organizations never match.
    Output: request_id, source, allowed.
    """
    actors = users.select(F.col("id").alias("actor_id"), F.col("organization_id").alias("actor_org"),
                          F.col("role").alias("actor_role"), F.lit(True).alias("actor_found"))
    ev = reg_events.select(F.col("id").alias("event_id"), F.col("organization_id").alias("event_org"),
                           F.col("is_deleted").alias("event_deleted"))
    admin = F.coalesce(F.col("actor_role") == ADMIN, F.lit(False))
    live_same_org = (
        F.col("event_org").isNotNull() & F.col("actor_org").isNotNull()
        & (F.col("event_org") == F.col("actor_org")) & ~F.coalesce(F.col("event_deleted"), F.lit(True))
    )
    edits = (
        event_edits.select("request_id", "action", "event_id", "actor_id").dropDuplicates(["request_id"])
        .join(actors, "actor_id", "left").join(ev, "event_id", "left")
    )
    edit_ok = (
        F.when(F.col("actor_found").isNull(), F.lit(False))
        .when(F.col("action") == "create", admin & F.col("actor_org").isNotNull())
        .when(F.col("action").isin("update", "delete"), admin & live_same_org)
        .otherwise(F.lit(False))
    )
    edit_rows = edits.select("request_id", F.lit("event_edit").alias("source"),
                             F.coalesce(edit_ok, F.lit(False)).alias("allowed"))

    roster_ev = roster.select(F.col("id").alias("roster_id"), F.col("event_id").alias("roster_event")).join(
        reg_events.select(F.col("id").alias("roster_event"), F.col("organization_id").alias("roster_org")),
        "roster_event", "left",
    )
    req = (
        checkin_requests.select("request_id", "kind", "roster_id", "event_id", "actor_id")
        .dropDuplicates(["request_id"])
        .join(actors, "actor_id", "left").join(ev, "event_id", "left")
        .join(roster_ev, "roster_id", "left")
    )
    roster_ok = F.col("roster_org").isNotNull() & (F.col("roster_org") == F.col("actor_org"))
    checkin_ok = (
        F.when(F.col("kind") == "walk_in", live_same_org)
        .when(F.col("kind") == "roster", live_same_org & roster_ok)
        .otherwise(F.lit(False))
    )
    checkin_rows = req.select("request_id", F.lit("checkin").alias("source"),
                              F.coalesce(checkin_ok, F.lit(False)).alias("allowed"))
    return edit_rows.unionByName(checkin_rows)


def event_user_org_match(checkin_requests: DataFrame, reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Per distinct (event, actor) of check-in requests, whether their organizations match.

    Output: event_id, actor_id, event_org, user_org, match.
    """
    pairs = checkin_requests.select("event_id", "actor_id").distinct()
    ev = reg_events.select(F.col("id").alias("event_id"), F.col("organization_id").alias("event_org"))
    us = users.select(F.col("id").alias("actor_id"), F.col("organization_id").alias("user_org"))
    return pairs.join(ev, "event_id", "left").join(us, "actor_id", "left").select(
        "event_id", "actor_id", "event_org", "user_org",
        F.coalesce(F.col("event_org") == F.col("user_org"), F.lit(False)).alias("match"),
    )


def users_with_org(users: DataFrame, organizations: DataFrame) -> DataFrame:
    """Every user with its organization's name, null when the organization is missing."""
    orgs = organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("organization_name"))
    return users.join(orgs, "organization_id", "left").select(
        F.col("id").alias("user_id"), "email", "full_name", "role", "organization_id", "organization_name"
    )


def staff_change_allowed(actor: str = "actor", target: str = "target") -> Column:
    """Whether the policy allows a staff edit; default deny.

    Needs the edit's columns, ``target_org_exists``, and the structs ``actor``
    and ``target`` (``role``, ``organization_id``; null when there is no such
    user). Admins rename their own organization, add people to it, and change
    or remove its people without moving them elsewhere. Everyone may edit
    themselves, but nobody changes their own role or organization.
    """
    org, role = F.col("organization_id"), F.col("role")
    a_org, t_org, t_role = (F.col(f"{actor}.organization_id"), F.col(f"{target}.organization_id"), F.col(f"{target}.role"))
    admin = is_admin(F.col(f"{actor}.role"))
    myself = F.col("actor_id") == F.col("target_id")
    moves_self = (role.isNotNull() & ~role.eqNullSafe(t_role)) | (org.isNotNull() & ~org.eqNullSafe(t_org))
    of_target = admin & (a_org == t_org)
    user = (
        F.when(F.col("action") == "create", admin & (org == a_org))
        .when(F.col(target).isNull(), F.lit(False))
        .when((F.col("action") == "update") & myself, ~moves_self)
        .when(F.col("action") == "update", of_target & (org.isNull() | (org == a_org)))
        .when(F.col("action") == "delete", of_target)
    )
    organization = (F.col("action") == "update") & admin & (a_org == F.col("target_id")) & F.col("target_org_exists")
    allowed = F.when(F.col("kind") == "user", user).when(F.col("kind") == "organization", organization)
    return F.coalesce(F.col(actor).isNotNull() & allowed, F.lit(False))


def authorize_staff_changes(staff_edits: DataFrame, users: DataFrame, organizations: DataFrame) -> DataFrame:
    """Labels each requested change to staff profiles and organizations as allowed or denied.

    Output: request_id, allowed.
    """
    profile = F.struct("role", "organization_id")
    actors = users.select(F.col("id").alias("actor_id"), profile.alias("actor"))
    targets = users.select(F.col("id").alias("target_id"), profile.alias("target"))
    orgs = organizations.select(F.col("id").alias("target_id"), F.lit(True).alias("target_org_exists"))
    edits = staff_edits.dropDuplicates(["request_id"])
    judged = edits.join(actors, "actor_id", "left").join(targets, "target_id", "left").join(orgs, "target_id", "left")
    return judged.select("request_id", staff_change_allowed().alias("allowed"))
