"""Staff changes applied in time order, each judged on the staff that earlier ones left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.access import staff_change_allowed
from rosterflow.schemas import USER_ROLES
from rosterflow.session import write_once

#: monotonically_increasing_id() keeps the task in the bits above these.
ROW_BITS = 33


def last_before(df: DataFrame, key: str, order_by: str, values: list[str]) -> DataFrame:
    """Replaces ``values`` by the last ones that aren't null in earlier rows of the same ``key``.

    Rows are range-partitioned on key and order, so a key with very many rows
    spans tasks; each task takes what the key's earlier tasks ended with.
    """
    ranged = df.repartitionByRange(key, order_by).sortWithinPartitions(key, order_by)
    placed = write_once(ranged.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftrightunsigned("_place", ROW_BITS))
    ends = placed.groupBy(key, "_task").agg(*[F.expr(f"max_by({v}, _place) FILTER (WHERE {v} IS NOT NULL)").alias(v) for v in values])
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    known = lambda v, keys, order: F.last(v, ignorenulls=True).over(earlier(keys, order))
    carried = ends.select(key, "_task", *[known(v, [key], "_task").alias(f"_{v}") for v in values])
    rest = [c for c in df.columns if c not in values]
    within = placed.select(*rest, "_task", *[known(v, [key, "_task"], "_place").alias(v) for v in values])
    return within.join(carried, [key, "_task"]).select(*rest, *[F.coalesce(v, f"_{v}").alias(v) for v in values])


def _status() -> Column:
    """Why a request is refused, or ``applied``."""
    create, delete = (F.col("kind") == "user") & (F.col("action") == "create"), F.col("action") == "delete"
    return (
        F.when(~staff_change_allowed(), "not_authorized")
        .when((F.col("kind") == "user") & ~F.coalesce(F.col("role").isin(*USER_ROLES), F.lit(True)), "bad_role")
        .when(create & F.col("target").isNotNull(), "exists")
        .when(create & F.col("account_email").isNull(), "no_account")
        .when(delete & F.col("has_events"), "has_events")
        .otherwise("applied")
    )


def judge_staff_edits(staff_edits: DataFrame, users: DataFrame, organizations: DataFrame, accounts: DataFrame, reg_events: DataFrame) -> DataFrame:
    """The status of every staff request, as if they were applied one by one by (requested_at, request_id).

    A request depends on the role, organization and existence of its actor and its
    target, which earlier requests may have changed. All requests are judged at once on
    the staff that the applied ones of the last pass give at each instant, until a pass changes
    nothing. As nothing depends on later requests, that is the one-by-one result, and the passes are at most
    one more than the longest chain of requests that depend on each other. Repeated requests count once.

    Output: the request's columns, ``o`` (its instant), ``account_email`` and ``status``:
    applied, not_authorized, bad_role, exists, no_account or has_events.
    """
    flag = lambda df, column, name: df.select(F.col(column).alias("target_id"), F.lit(True).alias(name)).where("target_id IS NOT NULL").distinct()
    requests = write_once(
        staff_edits.dropDuplicates(["request_id"])
        .withColumn("o", F.struct("requested_at", "request_id"))
        .join(flag(organizations, "id", "target_org_exists"), "target_id", "left")
        .join(flag(reg_events, "created_by", "has_events"), "target_id", "left")
        .join(accounts.groupBy(F.col("id").alias("target_id")).agg(F.max("email").alias("account_email")), "target_id", "left")
        .fillna(False, ["target_org_exists", "has_events"])
    )
    named = requests.select(F.explode(F.array("actor_id", "target_id")).alias("person"), "o", "request_id", F.lit(0).alias("step"))
    start = users.select(F.col("id").alias("person"), "role", "organization_id", F.lit(True).alias("present")).join(
        named.select("person").distinct(), "person", "left_semi"
    )
    judged = requests.withColumn("status", F.lit("not_authorized"))
    while True:
        changes = judged.where("status = 'applied' AND kind = 'user'").select(
            F.col("target_id").alias("person"), "o", F.lit(1).alias("step"),
            F.when(F.col("action") == "create", F.coalesce("role", F.lit("assistant"))).otherwise(F.col("role")).alias("role"),
            "organization_id",
            F.when(F.col("action") == "create", True).when(F.col("action") == "delete", False).alias("present"),
        )
        # Within one instant a request is judged (step 0) before it takes effect (step 1).
        timeline = named.unionByName(start, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
        timeline = timeline.select("person", F.struct("o", "step").alias("at"), "request_id", "role", "organization_id", "present")
        then = last_before(timeline, "person", "at", ["role", "organization_id", "present"]).where("request_id IS NOT NULL AND present")
        state = then.select("request_id", "person", F.struct("role", "organization_id").alias("state")).dropDuplicates(["request_id", "person"])
        of = lambda side: state.select("request_id", F.col("person").alias(f"{side}_id"), F.col("state").alias(side))
        again = (
            judged.withColumnRenamed("status", "before")
            .join(of("actor"), ["request_id", "actor_id"], "left")
            .join(of("target"), ["request_id", "target_id"], "left")
            .withColumn("status", _status())
        )
        again = write_once(again.drop("actor", "target"))
        judged = again.drop("before")
        if again.where("(before = 'applied') != (status = 'applied')").isEmpty():
            return judged


def apply_staff_edits(judged: DataFrame, users: DataFrame, organizations: DataFrame, participants: DataFrame, now) -> dict[str, DataFrame]:
    """The next users, organizations and participants after all applied requests.

    Created people get their account's email and, where not given, that email as
    name and the role assistant. Updates overwrite what they give. Participants
    lose the link to whoever registered them when that person is deleted.
    """
    applied = judged.where("status = 'applied'")
    last = lambda value, when="true": F.expr(f"max_by({value}, o) FILTER (WHERE ({value}) IS NOT NULL AND {when})")
    born = "action = 'create'"
    changed = applied.where("kind = 'user'").groupBy(F.col("target_id").alias("id")).agg(
        last(f"coalesce(name, IF({born}, account_email, NULL))", "action != 'delete'").alias("_name"),
        last(f"coalesce(role, IF({born}, 'assistant', NULL))", "action != 'delete'").alias("_role"),
        last("organization_id", "action != 'delete'").alias("_org"),
        last("account_email", born).alias("_email"),
        last("action", "action != 'update'").alias("_life"),
    )
    stamp = F.lit(now).cast("timestamp")
    new = F.coalesce(F.col("_life") == "create", F.lit(False))
    touched = changed.withColumn("_touched", F.lit(True))
    next_users = users.join(touched, "id", "full_outer").where("_life IS NULL OR _life != 'delete'").select(
        "id",
        F.when(new, F.col("_email")).otherwise(F.col("email")).alias("email"),
        F.coalesce("_name", "full_name").alias("full_name"),
        F.coalesce("_role", "role").alias("role"),
        F.coalesce("_org", "organization_id").alias("organization_id"),
        F.when(new, stamp).otherwise(F.col("created_at")).alias("created_at"),
        F.when(F.col("_touched"), stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    names = applied.where("kind = 'organization'").groupBy(F.col("target_id").alias("id")).agg(last("name").alias("_name"))
    next_organizations = organizations.join(names, "id", "left").withColumn("name", F.coalesce("_name", "name")).select(organizations.columns)
    gone = applied.where("kind = 'user' AND action = 'delete'").select(F.col("target_id").alias("registered_by"), F.lit(True).alias("_gone")).distinct()
    next_participants = participants.join(gone, "registered_by", "left").withColumn(
        "registered_by", F.when(F.col("_gone").isNull(), F.col("registered_by"))
    ).select(participants.columns)
    return {"users": next_users, "organizations": next_organizations, "participants": next_participants}
