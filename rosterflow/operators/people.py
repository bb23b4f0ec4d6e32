"""The same person across a tenant's guest lists and check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import nz, search_term
from rosterflow.operators.components import connected_components

#: Ends the addresses given to people without one; they tell nobody apart.
PLACEHOLDER = "@temp.com"


def people_directory(roster: DataFrame, participants: DataFrame, reg_events: DataFrame) -> DataFrame:
    """Gives every roster and participant row of a tenant the id of its person.

    Rows of one tenant are one person if an email, an identity number or a
    check-in links them, directly or through other rows. Everyone who shares a
    value is linked to the first of them, so a common value costs one link a
    row. Output: source, row_id, organization_id, person_id (the person's smallest row id).
    """
    owned = reg_events.where("organization_id is not null").select(F.col("id").alias("event_id"), "organization_id")

    def rows(table: DataFrame, source: str, participant: str) -> DataFrame:
        return table.join(owned, "event_id").select(
            F.lit(source).alias("source"), F.col("id").alias("row_id"), "organization_id", F.concat("id", F.lit(f" {source}")).alias("node"),
            F.array(
                F.struct(F.lit("email").alias("kind"), search_term("email").alias("value")),
                F.struct(F.lit("dni").alias("kind"), F.lower(F.regexp_replace("dni", "[^0-9A-Za-z]", "")).alias("value")),
                F.struct(F.lit("participant").alias("kind"), F.col(participant).alias("value")),
            ).alias("keys"),
        )

    everyone = rows(roster, "roster", "registered_participant_id").unionByName(rows(participants, "participant", "id"))
    keyed = everyone.select("node", "source", "organization_id", F.inline("keys")).where(nz("value").isNotNull() & ~((F.col("kind") == "email") & F.endswith("value", F.lit(PLACEHOLDER))))
    by = ["organization_id", "kind", "value"]
    firsts = keyed.groupBy(*by).agg(F.min("node").alias("b"), F.min("source").alias("source"))
    # A link to a participant that isn't there links nothing.
    firsts = firsts.where("kind != 'participant' or source = 'participant'").select(*by, "b")
    found = connected_components(keyed.join(firsts, by).select(F.col("node").alias("a"), "b"))
    rooted = everyone.drop("keys").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    people = rooted.groupBy("root").agg(F.min("row_id").alias("person_id"))
    return rooted.join(people, "root").select("source", "row_id", "organization_id", "person_id")
