"""Desk searches over rosters and participants, answered for a table of terms.

Every term is scoped first: it only sees rows of its event when the searcher
is a member of the event's organization and the event is live. Equal searches of an
event are answered once. In small events, searches are compared with every row;
in large ones they are looked up in indexes of the rows' text, so that the work
doesn't grow with searches times rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.substrings import FIELD_END, TextIndex, any_contains
from rosterflow.functions.text import search_term
from rosterflow.operators.access import scoped_events
from rosterflow.operators.ordering import rank_within, top_k_within

ROSTER_FIELDS = ("full_name", "email", "dni", "identifier_value")
# Rows of an event in one bucket, about; each of the event's terms is copied once per bucket.
BUCKET_ROWS = 1000
# An event with more searches times rows than this gets its text indexed, in groups of at most about this size.
COMPARED_PAIRS = 1_000_000
INDEXED_ROWS = 100_000
INDEXED_SEARCHES = 500_000
PARTICIPANT_FIELDS = ("full_name", "email", "area")


def scoped_terms(terms: DataFrame, reg_events: DataFrame, users: DataFrame, scope: str) -> DataFrame:
    """Terms of one scope with ``t`` (normalized term) and ``allowed`` (searcher may see the event)."""
    ev = scoped_events(reg_events).select(F.col("id").alias("event_id"), F.col("organization_id").alias("ev_org"))
    us = users.select(F.col("id").alias("actor_id"), F.col("organization_id").alias("actor_org"))
    return (
        terms.where(F.col("scope") == scope)
        .select("term_id", "event_id", "actor_id", search_term(F.col("term")).alias("t"))
        .join(ev, "event_id", "left").join(us, "actor_id", "left")
        .withColumn("allowed", F.coalesce(F.col("ev_org") == F.col("actor_org"), F.lit(False)))
        .select("term_id", "event_id", "t", "allowed")
    )


def like_pattern(t: Column) -> Column:
    """LIKE pattern of a desk term: '%' and '*' match any run, '_' any one character.

    Backslashes are escaped so they match literally; commas and every other
    character are literal.
    """
    escaped = F.replace(t, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), F.replace(escaped, F.lit("*"), F.lit("%")), F.lit("%"))


def has_wildcard(t: Column) -> Column:
    """True when a term holds '%', '*' or '_'."""
    return t.rlike(r"[%*_]")


def salted_join(terms: DataFrame, rows: DataFrame, term_event: str, row_event: str, row_key: str, cond: Column) -> DataFrame:
    """Joins terms to the rows of their event with the match as join condition.

    An event has as many buckets as its number of rows asks for. Rows get a
    bucket from a hash of ``row_key``; each term is copied into every bucket of
    its event. The join key (event, bucket) spreads an event of any size over
    many tasks, whatever the join strategy, and small events cost no copies.
    """
    spark = terms.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).cast("int").alias("_buckets")
    sizes = rows.groupBy(F.col(row_event).alias("_sized")).agg(buckets)
    t = terms.join(sizes, F.col(term_event) == F.col("_sized")).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_sized", "_buckets").repartition(
        n, term_event, "_salt")
    r = rows.join(sizes, F.col(row_event) == F.col("_sized")).withColumn(
        "_salt_r", F.pmod(F.xxhash64(row_key), F.col("_buckets")).cast("int")).drop("_sized", "_buckets")
    on = (t[term_event] == r[row_event]) & (t["_salt"] == r["_salt_r"]) & cond
    return t.join(r, on).drop("_salt", "_salt_r")


def lowered(df: DataFrame, fields) -> DataFrame:
    """Adds ``_lc_<field>`` = lower(field) once per row, before rows meet terms."""
    return df.select("*", *[F.lower(F.col(f)).alias(f"_lc_{f}") for f in fields])


def _any_like(pattern: Column, fields, t: Column | None = None) -> Column:
    """Any (lower-cased) field matches the term. Terms without wildcards are
    plain substring tests; only wildcard terms pay for a pattern match."""
    cond = None
    for f in fields:
        c = F.like(F.col(f"_lc_{f}"), pattern)
        if t is not None:
            c = F.when(F.col("_wild"), c).otherwise(F.contains(F.col(f"_lc_{f}"), t))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def _any_contains(t: Column, fields) -> Column:
    cond = None
    for f in fields:
        c = F.contains(F.col(f"_lc_{f}"), t)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def _look_up(keep: int):
    """Answers one group's searches from an index of its rows; ``found`` counts a search's matches in the group."""

    def answer(searches: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["newest", "row_id"], ascending=[False, True], ignore_index=True)
        term, text, found = TextIndex(rows["text"].tolist()).look_up(searches["t"].tolist(), keep)
        out = rows[["row_id", "newest"]].take(text).reset_index(drop=True)
        for column in ("event_id", "t"):
            out[column] = searches[column].to_numpy()[term]
        out["found"] = found
        return out[["event_id", "t", "row_id", "newest", "found"]]

    return answer


def _answered(searches: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The searches of one group that match any of its rows."""
    return searches.loc[any_contains(rows["text"].tolist(), searches["t"].tolist()), ["event_id", "t"]]


def _sizes(searches: DataFrame, rows: DataFrame) -> DataFrame:
    """Per event with searches and rows: their numbers, and ``_few`` where each search is compared with each row."""
    asked = searches.groupBy("event_id").agg(F.count(F.lit(1)).alias("_asked"))
    sizes = rows.groupBy("event_id").agg(F.count(F.lit(1)).alias("_held")).join(asked, "event_id")
    return sizes.withColumn("_few", F.col("_asked") * F.col("_held") <= COMPARED_PAIRS)


def _compared(searches: DataFrame, rows: DataFrame, sizes: DataFrame, fields, how: str) -> DataFrame:
    """Searches of events with few searches or rows, joined to the rows that match them."""
    n = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = searches.join(sizes.where("_few"), "event_id").select(
        "event_id", "t", like_pattern(F.col("t")).alias("pattern"), has_wildcard(F.col("t")).alias("_wild"))
    cond = _any_like(F.col("pattern"), fields, F.col("t"))
    r = lowered(rows, fields).withColumnRenamed("event_id", "_event")
    return s.repartition(n, "event_id").join(r, (F.col("event_id") == F.col("_event")) & cond, how)


def _looked_up(searches: DataFrame, rows: DataFrame, sizes: DataFrame, fields, kept: list[str], answer, schema: str) -> DataFrame:
    """What ``answer`` gives for the searches and rows of each group of the other events.

    Groups have bounded size, and every search meets each group of its event's
    rows. Rows have their fields as one ``text``, and the columns ``kept``.
    """
    n = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = sizes.where("not _few").select("event_id", F.ceil(F.col("_held") / INDEXED_ROWS).cast("int").alias("_row_groups"),
                                            F.ceil(F.col("_asked") / INDEXED_SEARCHES).cast("int").alias("_search_groups"))

    def group_of(key: str, number: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(number)).cast("int")

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    end = F.lit(bytearray(FIELD_END))
    text = F.concat(*[F.coalesce(F.concat(F.lower(f).cast("binary"), end), F.lit(bytearray())) for f in fields])
    keys = ["event_id", "_row_group", "_search_group"]
    s = searches.join(groups, "event_id").withColumn("_search_group", group_of("t", "_search_groups")).withColumn(
        "_row_group", every("_row_groups")).select(*keys, "t").repartition(n, *keys)
    r = rows.withColumn("text", text).join(groups, "event_id").withColumn(
        "_row_group", group_of("row_id", "_row_groups")).withColumn("_search_group", every("_search_groups")).select(
        *keys, *kept, "text").repartition(n, *keys)
    return s.groupBy(*keys).cogroup(r.groupBy(*keys)).applyInPandas(answer, schema)


def matches(searches: DataFrame, rows: DataFrame, fields, keep: int) -> DataFrame:
    """Rows of each search's event with a field that matches it, ignoring case.

    ``searches`` has distinct (event_id, t), none blank; ``rows`` has event_id,
    row_id, newest (a number, greatest first) and the fields. Where an event has
    few searches or rows, each search is compared with each row. Elsewhere the
    rows are indexed in groups of bounded size, and every search is looked up in
    each group of its event. A group gives at most ``keep`` rows of a search, the
    first in order.
    Output: event_id, t, row_id, newest, found. ``found`` is 1 for compared
    rows, and the search's number of matches in the group for looked-up ones.
    """
    sizes = _sizes(searches, rows)
    compared = _compared(searches, rows, sizes, fields, "inner").select(
        "event_id", "t", "row_id", "newest", F.lit(1).cast("long").alias("found"))
    return compared.unionByName(_looked_up(searches, rows, sizes, fields, ["row_id", "newest"], _look_up(keep),
                                           "event_id string, t string, row_id string, newest long, found long"))


def answered(searches: DataFrame, rows: DataFrame, fields) -> DataFrame:
    """The searches for which ``matches`` has any row, without finding all of them.

    Output: event_id, t; once for each group of rows with a match.
    """
    sizes = _sizes(searches, rows)
    return _compared(searches, rows, sizes, fields, "left_semi").select("event_id", "t").unionByName(
        _looked_up(searches, rows, sizes, fields, [], _answered, "event_id string, t string"))


def _pending(roster: DataFrame) -> DataFrame:
    """Pending roster rows as ``matches`` takes them."""
    newest = F.coalesce(F.unix_micros("uploaded_at"), F.lit(-(2**63)))
    return roster.where(~F.col("is_registered")).select(
        "event_id", F.col("id").alias("row_id"), newest.alias("newest"), *ROSTER_FIELDS)


def _asked(terms: DataFrame) -> DataFrame:
    """What the terms ask for, each non-blank search of an event once."""
    return terms.where(F.col("allowed") & (F.col("t") != "")).select("event_id", "t").distinct()


def roster_search(terms: DataFrame, roster: DataFrame, reg_events: DataFrame, users: DataFrame,
                  limit: int = 50) -> DataFrame:
    """Pending roster rows matching each roster term, newest upload first, at most ``limit``.

    A blank term lists every pending row of the event, uncapped. As these lists
    are the same for all blank terms of an event, its rows are numbered once.
    Output: term_id, roster_id, position (int).
    """
    st = scoped_terms(terms, reg_events, users, "roster").where(F.col("allowed"))
    pending = _pending(roster)
    order = [F.col("newest").desc(), F.col("row_id").asc()]
    first = top_k_within(matches(_asked(st), pending, ROSTER_FIELDS, limit), ["event_id", "t"], order, limit).drop("position")
    capped = top_k_within(st.join(first, ["event_id", "t"]), ["term_id"], order, limit, "position", "int")
    blank = st.where(F.col("t") == "").select("term_id", "event_id")
    listed = pending.join(blank.select("event_id").distinct(), "event_id", "left_semi").select("event_id", "row_id", "newest")
    numbered = rank_within(listed, ["event_id"], order, "position", "int").withColumnRenamed("event_id", "r_event")
    whole = salted_join(blank, numbered, "event_id", "r_event", "row_id", F.lit(True))
    cols = ["term_id", F.col("row_id").alias("roster_id"), "position"]
    return capped.select(*cols).unionByName(whole.select(*cols))


def search_miss_report(terms: DataFrame, roster: DataFrame, reg_events: DataFrame, users: DataFrame) -> DataFrame:
    """Per event, roster searches, searches that found nothing, and blank searches.

    Output: event_id, searches, misses, blank.
    """
    st = scoped_terms(terms, reg_events, users, "roster")
    pending = _pending(roster)
    hits = answered(_asked(st), pending, ROSTER_FIELDS).unionByName(
        pending.select("event_id", F.lit("").alias("t"))).distinct().withColumn("hit", F.col("t").isNotNull())
    return (
        st.join(hits, ["event_id", "t"], "left")
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("searches"),
             F.count_if(~F.col("allowed") | F.col("hit").isNull()).alias("misses"),
             F.count_if(F.col("t") == "").alias("blank"))
    )


def participant_search(terms: DataFrame, participants: DataFrame, reg_events: DataFrame,
                       users: DataFrame) -> DataFrame:
    """Participants whose name, email or area contains each participant term literally.

    Case-insensitive; no wildcards; no cap; a blank term lists every participant
    of the event. Output: term_id, participant_id.
    """
    st = scoped_terms(terms, reg_events, users, "participants").where(F.col("allowed"))
    p = lowered(participants.select(F.col("id").alias("participant_id"), F.col("event_id").alias("p_event"),
                                    *PARTICIPANT_FIELDS), PARTICIPANT_FIELDS)
    cond = (F.col("t") == "") | _any_contains(F.col("t"), PARTICIPANT_FIELDS)
    return salted_join(st, p, "event_id", "p_event", "participant_id", cond).select("term_id", "participant_id")


def roster_search_load(terms: DataFrame, roster: DataFrame, reg_events: DataFrame, users: DataFrame,
                       limit: int = 50) -> DataFrame:
    """Per desk (actor at an event) and UTC hour: roster searches, how many filled the cap, the most rows one matched.

    Blank terms count as searches only. Output: event_id, actor_id, hour,
    searches, capped, most_matches.
    """
    hour = F.timestamp_seconds(F.unix_seconds("requested_at") - F.pmod(F.unix_seconds("requested_at"), F.lit(3600)))
    asked = terms.where(F.col("scope") == "roster")
    st = scoped_terms(terms, reg_events, users, "roster").where(F.col("allowed"))
    counts = matches(_asked(st), _pending(roster), ROSTER_FIELDS, 1).groupBy("event_id", "t").agg(F.sum("found").alias("found"))
    found = st.join(counts, ["event_id", "t"]).select("term_id", "found")
    return (
        asked.select("term_id", "event_id", "actor_id", hour.alias("hour"))
        .join(found, "term_id", "left")
        .groupBy("event_id", "actor_id", "hour")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("found") >= limit).alias("capped"),
             F.coalesce(F.max("found"), F.lit(0)).cast("long").alias("most_matches"))
    )
