"""Jobs: integrity checks over the five core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import integrity as G
from rosterflow.operators.changes import deletion_impact
from rosterflow.sources.tables import Tables, table_path

CORE = ["organizations", "users", "reg_events", "participants", "roster", "auth_accounts"]


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row breaking NOT NULL, key, unique, enum or foreign-key rules."""
    t = Tables(spark, tables_dir)
    return G.constraint_violations({n: getattr(t, n) for n in CORE})


def dataset_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine named health checks, each ok or fail."""
    raw = {n: spark.read.parquet(table_path(tables_dir, n)) for n in CORE}
    return G.dataset_health_report(raw)


def organization_delete_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would go with each tenant if it were deleted, and whether something forbids it."""
    t = Tables(spark, tables_dir)
    return deletion_impact(t.organizations, t.users, t.reg_events, t.participants, t.roster)
