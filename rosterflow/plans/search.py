"""Jobs: desk searches and their miss report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import search as Se
from rosterflow.plans.params import SEARCH_LIMIT
from rosterflow.sources.tables import Tables


def roster_search(spark: SparkSession, tables_dir: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Answers every roster search term, at most ``limit`` rows per term."""
    t = Tables(spark, tables_dir)
    return Se.roster_search(t.search_terms, t.roster, t.reg_events, t.users, limit)


def participant_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers every participant search term."""
    t = Tables(spark, tables_dir)
    return Se.participant_search(t.search_terms, t.participants, t.reg_events, t.users)


def search_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, roster searches that found nothing."""
    t = Tables(spark, tables_dir)
    return Se.search_miss_report(t.search_terms, t.roster, t.reg_events, t.users)


def roster_search_latency(spark: SparkSession, tables_dir: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Per desk and hour, roster searches and how often they filled the cap, to size it."""
    t = Tables(spark, tables_dir)
    return Se.roster_search_load(t.search_terms, t.roster, t.reg_events, t.users, limit)
