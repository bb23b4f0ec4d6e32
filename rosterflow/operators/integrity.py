"""Data-model integrity: constraint violations and a dataset health report.

Parquet does not enforce NOT NULL, keys or references, so they are checked as
data. Each rule is one scan or one anti-join; results are unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import schemas

# Required (NOT NULL) columns of each table, ids aside.
NOT_NULL = {
    "organizations": ("name", "created_at"),
    "users": ("email", "full_name", "role", "organization_id", "created_at", "updated_at"),
    "reg_events": ("organization_id", "created_by", "name", "is_deleted", "created_at", "updated_at"),
    "participants": ("event_id", "participant_type", "full_name", "email", "area", "registered_at", "updated_at"),
    "roster": ("event_id", "identifier_type", "identifier_value", "is_registered", "uploaded_at"),
}

# Enumerated columns and their domains.
DOMAINS = {
    ("users", "role"): schemas.USER_ROLES,
    ("participants", "participant_type"): schemas.PARTICIPANT_TYPES,
    ("roster", "identifier_type"): schemas.IDENTIFIER_TYPES,
}

# References: (table, column) -> parent table, matched on the parent's id.
FOREIGN_KEYS = {
    ("users", "id"): "auth_accounts",
    ("users", "organization_id"): "organizations",
    ("reg_events", "organization_id"): "organizations",
    ("reg_events", "created_by"): "users",
    ("participants", "registered_by"): "users",
    ("participants", "event_id"): "reg_events",
    ("roster", "event_id"): "reg_events",
    ("roster", "registered_participant_id"): "participants",
}


def _violations(df: DataFrame, table: str, cond, rule: str) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.col("id"), F.lit(rule).alias("rule"))


def _row_rules(table: str, df: DataFrame) -> DataFrame:
    """NOT NULL and domain rules of one table in a single scan: each row emits the
    names of the rules it breaks."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[table]]
    for (t, col), domain in DOMAINS.items():
        if t == table:
            checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*domain), F.lit(f"domain:{col}")))
    broken = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return (df.select("id", broken.alias("rules")).where(F.size("rules") > 0)
            .select(F.lit(table).alias("table_name"), "id", F.explode("rules").alias("rule")))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, id, rule) broken in the five tables.

    ``tables`` maps names to DataFrames: organizations, users, reg_events,
    participants, roster and auth_accounts. Row rules take one scan per table;
    key and uniqueness rules one aggregate each; every reference one anti-join.
    """
    parts = [_row_rules(table, tables[table]) for table in NOT_NULL]
    for table in NOT_NULL:
        dup = tables[table].groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup.select(F.lit(table).alias("table_name"), "id", F.lit("duplicate_id").alias("rule")))
    users = tables["users"]
    dup_mail = users.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 1)
    parts.append(users.join(dup_mail.select("email"), "email", "left_semi").select(
        F.lit("users").alias("table_name"), "id", F.lit("duplicate_email").alias("rule")))
    for (table, col), parent in FOREIGN_KEYS.items():
        parent_ids = tables[parent].select(F.col("id").alias("_ref")).distinct()
        child = tables[table].where(F.col(col).isNotNull())
        orphans = child.join(parent_ids, child[col] == parent_ids["_ref"], "left_anti")
        parts.append(orphans.select(F.lit(table).alias("table_name"), "id", F.lit(f"missing_parent:{col}").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Columns each table must have, from the table descriptions.
EXPECTED_COLUMNS = {
    "organizations": [f.name for f in schemas.ORGANIZATIONS.fields],
    "users": [f.name for f in schemas.USERS.fields],
    "reg_events": [f.name for f in schemas.REG_EVENTS.fields],
    "participants": [f.name for f in schemas.PARTICIPANTS.fields],
    "roster": [f.name for f in schemas.ROSTER.fields],
}


def dataset_health_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Nine named checks, each 'ok' or 'fail': columns present, enum domains, default organization.

    Column checks look at each table's own columns (read without a declared
    schema); the others are one-row aggregates.
    """
    spark = tables["organizations"].sparkSession
    rows = []
    for table, expected in EXPECTED_COLUMNS.items():
        present = set(tables[table].columns)
        rows.append(spark.range(1).select(
            F.lit(f"{table}_columns").alias("check_name"),
            F.lit("ok" if all(c in present for c in expected) else "fail").alias("status")))
    for (table, col), domain, name in (
        (("users", "role"), schemas.USER_ROLES, "user_role_domain"),
        (("participants", "participant_type"), schemas.PARTICIPANT_TYPES, "participant_type_domain"),
        (("roster", "identifier_type"), schemas.IDENTIFIER_TYPES, "identifier_type_domain"),
    ):
        # A missing column fails its check.
        bad = F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*domain)) if col in tables[table].columns else F.lit(1)
        rows.append(tables[table].agg(bad.alias("n")).select(
            F.lit(name).alias("check_name"), F.when(F.col("n") == 0, "ok").otherwise("fail").alias("status")))
    named = "name" in tables["organizations"].columns
    has_default = F.count_if(F.col("name") == schemas.DEFAULT_ORGANIZATION_NAME) if named else F.lit(0)
    rows.append(tables["organizations"].agg(has_default.alias("n")).select(
        F.lit("default_organization").alias("check_name"),
        F.when(F.col("n") > 0, "ok").otherwise("fail").alias("status")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
