"""Guest-list ingest: gate files, infer their columns, normalize rows, replace rosters.

Input is the upload manifest (one row per uploaded file) and the data rows of
the files' first sheets (``file_id, row_no, header, cells``), all text. Every
step is a set-at-a-time job over all files. Per-file work (header lists, the
five-row samples, the inferred mapping) is small; only normalization touches
every data row, and it joins each row to its file's one-row mapping.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.ids import row_id
from rosterflow.functions.text import nz

ROLES = ("full_name", "email", "dni", "area")

# Whole words of a normalized header that give a column its role, in the order
# the roles are tried.
HEADER_WORDS = (
    ("email", ("email", "mail", "correo")),
    ("dni", ("dni", "cedula", "documento", "identification", "identificacion")),
    ("area", ("area", "department", "departamento", "team")),
    ("full_name", ("name", "nombre", "nombres", "participant", "participante")),
)

# Value patterns used when no header word matches; a role is given when at
# least VALUE_SHARE of a column's non-empty sample values match.
EMAIL_PATTERN = r"^[^@ ]+@[^@ ]+\.[^@ ]+$"
DNI_PATTERN = r"^[0-9]{6,12}$"
VALUE_SHARE = 0.8

ACCEPTED_EXTENSIONS = ("xlsx", "xls", "csv")
UNSUPPORTED_EXTENSIONS = ("xls",)
IDENTIFIER_PRIORITY = (("dni", "dni"), ("email", "email"), ("name", "full_name"))


def _strip_accents(s: pd.Series) -> pd.Series:
    def one(x):
        if x is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFKD", x) if not unicodedata.combining(ch))

    return s.map(one)


def strip_accents(c: Column) -> Column:
    """Removes combining marks after compatibility decomposition ('Área' -> 'Area').

    Spark has no accent folding; this small vectorized helper runs on header
    names only, never on data rows.
    """
    return F.pandas_udf(_strip_accents, "string")(c)


def normalize_header(c: Column) -> Column:
    """Header as matched against role words: no byte-order mark, lower case, no
    accents, non-alphanumerics as single spaces, trimmed."""
    no_bom = F.regexp_replace(c, "\ufeff", "")
    plain = strip_accents(F.lower(no_bom))
    spaced = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    return F.trim(spaced)


def header_role(normalized: Column) -> Column:
    """First role having one of its words as a whole word of the header, else null."""
    words = F.split(normalized, " ")
    out = F.lit(None).cast("string")
    for role, vocab in reversed(HEADER_WORDS):
        out = F.when(F.arrays_overlap(words, F.array(*[F.lit(w) for w in vocab])), F.lit(role)).otherwise(out)
    return out


def non_blank(cells: Column) -> Column:
    """True when a row has at least one value other than '' (white space counts)."""
    return F.exists(F.map_values(cells), lambda v: v.isNotNull() & (v != ""))


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per (file_id, row_no): repeated deliveries are identical copies."""
    return sheet_rows.dropDuplicates(["file_id", "row_no"])


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Distinct non-blank data rows."""
    return distinct_rows(sheet_rows.where(non_blank(F.col("cells"))))


def file_summary(sheet_rows: DataFrame) -> DataFrame:
    """One row per file that has rows, from a single aggregate over the sheet rows.

    Output: file_id, header, has_data (a non-blank row exists), first_cells
    (cells of the lowest-numbered non-blank row, or null).
    """
    nb = non_blank(F.col("cells"))
    return sheet_rows.groupBy("file_id").agg(
        F.min_by("header", "row_no").alias("header"),
        F.bool_or(nb).alias("has_data"),
        F.min_by(F.when(nb, F.col("cells")), F.when(nb, F.col("row_no"))).alias("first_cells"),
    )


def file_headers(sheet_rows: DataFrame) -> DataFrame:
    """One header list per file that has rows. Output: file_id, header."""
    return file_summary(sheet_rows).select("file_id", "header")


def sheet_columns(sheet_rows: DataFrame) -> DataFrame:
    """Each file's columns in header order, flagging those filled in the first data row.

    The first data row is the lowest-numbered non-blank row.
    Output: file_id, position, column_name, in_first_row.
    """
    cols = file_summary(sheet_rows).select("file_id", "first_cells",
                                           F.posexplode("header").alias("pos", "column_name"))
    filled = F.try_element_at(F.col("first_cells"), F.col("column_name")) != ""
    return cols.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
        F.coalesce(filled, F.lit(False)).alias("in_first_row"),
    )


def sheet_sample(sheet_rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct non-blank rows of every file, by row number.

    Ranking by dense rank keeps both copies of a row delivered twice, and the
    rank filter trims each task's rows to ``n`` row numbers per file before the
    shuffle, so a very large file moves only a few rows per task; the copies
    are dropped afterwards. Output: file_id, row_no, cells.
    """
    rows = sheet_rows.where(non_blank(F.col("cells"))).select("file_id", "row_no", "cells")
    w = Window.partitionBy("file_id").orderBy("row_no")
    first = rows.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")
    return first.dropDuplicates(["file_id", "row_no"])


def _value_roles(sample: DataFrame) -> DataFrame:
    """Role suggested by a column's sample values. Output: file_id, column_name, value_role."""
    values = sample.select("file_id", F.explode("cells").alias("column_name", "v")).where(
        F.col("v").isNotNull() & (F.col("v") != "")
    )
    stats = values.groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("v").rlike(EMAIL_PATTERN)).alias("n_email"),
        F.count_if(F.col("v").rlike(DNI_PATTERN)).alias("n_dni"),
    )
    role = (
        F.when(F.col("n_email") >= F.lit(VALUE_SHARE) * F.col("n"), F.lit("email"))
        .when(F.col("n_dni") >= F.lit(VALUE_SHARE) * F.col("n"), F.lit("dni"))
    )
    return stats.select("file_id", "column_name", role.alias("value_role")).where(F.col("value_role").isNotNull())


def column_roles(sheet_rows: DataFrame, upload_files: DataFrame, n: int = 5) -> DataFrame:
    """Every (file, column) of files with data, with the roles the inference rules consider.

    priority 0: operator override naming a header column; 1: header word;
    2: sample values (only for columns without a header role). Lower wins,
    then the leftmost column. A column no rule considers appears once with a
    null role. Output: file_id, pos, column_name, role, priority.
    """
    columns = file_summary(sheet_rows).where(F.col("has_data")).select(
        "file_id", F.posexplode("header").alias("pos", "column_name"))
    columns = columns.withColumn("header_role", header_role(normalize_header(F.col("column_name"))))
    overrides = (
        upload_files.where(F.col("override_mapping").isNotNull())
        .select("file_id", F.explode("override_mapping").alias("role", "column_name"))
        .where(F.col("role").isin(*ROLES))
        .groupBy("file_id", "column_name").agg(F.collect_set("role").alias("override_roles"))
    )
    j = columns.join(_value_roles(sheet_sample(sheet_rows, n)), ["file_id", "column_name"], "left").join(
        overrides, ["file_id", "column_name"], "left")

    def cand(role, priority):
        return F.struct(role.alias("role"), F.lit(priority).alias("priority"))

    empty = F.array().cast("array<struct<role:string,priority:int>>")
    candidates = F.concat(
        F.transform(F.coalesce("override_roles", F.array().cast("array<string>")), lambda r: cand(r, 0)),
        F.when(F.col("header_role").isNotNull(), F.array(cand(F.col("header_role"), 1))).otherwise(empty),
        F.when(F.col("header_role").isNull() & F.col("value_role").isNotNull(),
               F.array(cand(F.col("value_role"), 2))).otherwise(empty),
    )
    return j.select("file_id", "pos", "column_name", F.explode_outer(candidates).alias("c")).select(
        "file_id", "pos", "column_name", F.col("c.role").alias("role"), F.col("c.priority").alias("priority"))


def column_mapping(sheet_rows: DataFrame, upload_files: DataFrame, n: int = 5) -> DataFrame:
    """Source column (or null) of each role per file, and the file's identifier.

    One row per file with a non-blank data row. The identifier is dni if
    mapped, else email, else name (the full_name column), else null.
    Output: file_id, full_name, email, dni, area, identifier_type, identifier_column.
    """
    m = column_roles(sheet_rows, upload_files, n).groupBy("file_id").pivot("role", list(ROLES)).agg(
        F.min_by("column_name", F.struct("priority", "pos"))
    )
    for r in ROLES:
        if r not in m.columns:
            m = m.withColumn(r, F.lit(None).cast("string"))
    ident_type = F.lit(None).cast("string")
    ident_col = F.lit(None).cast("string")
    for kind, role in reversed(IDENTIFIER_PRIORITY):
        ident_type = F.when(F.col(role).isNotNull(), F.lit(kind)).otherwise(ident_type)
        ident_col = F.when(F.col(role).isNotNull(), F.col(role)).otherwise(ident_col)
    return m.select("file_id", *ROLES, ident_type.alias("identifier_type"), ident_col.alias("identifier_column"))


def file_extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the final path segment; null without a dot."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))


def upload_file_gate(upload_files: DataFrame, sheet_rows: DataFrame, mapping: DataFrame | None = None,
                     n: int = 5) -> DataFrame:
    """Accepts or rejects every uploaded file with one reason.

    invalid_type, unsupported_format, missing_content, empty, no_identifier,
    else accepted; the first that applies wins.
    Output: file_id, event_id, status, plus the mapping columns.
    """
    if mapping is None:
        mapping = column_mapping(sheet_rows, upload_files, n)
    ext = file_extension(F.col("path"))
    status = (
        F.when(ext.isNull() | ~ext.isin(*ACCEPTED_EXTENSIONS), F.lit("invalid_type"))
        .when(ext.isin(*UNSUPPORTED_EXTENSIONS), F.lit("unsupported_format"))
        .when(F.coalesce(F.col("size_bytes"), F.lit(0)) == 0, F.lit("missing_content"))
        .when(F.col("_mapped").isNull(), F.lit("empty"))
        .when(F.col("identifier_type").isNull(), F.lit("no_identifier"))
        .otherwise(F.lit("accepted"))
    )
    return (
        upload_files.join(mapping.withColumn("_mapped", F.lit(True)), "file_id", "left")
        .withColumn("status", status)
        .drop("_mapped")
    )


def roster_normalize(rows: DataFrame, gated: DataFrame) -> DataFrame:
    """Canonical pending roster rows of accepted files.

    ``rows`` are distinct non-blank data rows; ``gated`` is the gate's output.
    The mapped cell gives each field ('' and absent are null); a missing
    identifier is 'Unknown'; the whole sheet row is kept as ``raw_data``. Ids
    are hashed from (file_id, row_no), so a rerun yields the same ids.
    """
    files = gated.where(F.col("status") == "accepted").select(
        "file_id", "event_id", "uploaded_at", "identifier_type", "identifier_column", *ROLES
    )

    def cell(col_name):
        return nz(F.try_element_at(F.col("cells"), F.col(col_name)))

    return rows.join(files, "file_id").select(
        row_id("roster", "file_id", "row_no").alias("id"),
        "file_id", "row_no", "event_id", "identifier_type",
        F.coalesce(cell("identifier_column"), F.lit("Unknown")).alias("identifier_value"),
        *[cell(r).alias(r) for r in ROLES],
        F.col("cells").alias("raw_data"),
        F.lit(False).alias("is_registered"),
        F.lit(None).cast("string").alias("registered_participant_id"),
        "uploaded_at",
    )


def applied_files(gated: DataFrame) -> DataFrame:
    """The one accepted file applied per event: newest upload, ties to the greatest file_id.

    Output: file_id, event_id.
    """
    return (
        gated.where(F.col("status") == "accepted")
        .groupBy("event_id")
        .agg(F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id"))
    )


ROSTER_COLUMNS = [
    "id", "event_id", "identifier_type", "identifier_value", "full_name", "email", "dni", "area",
    "raw_data", "is_registered", "registered_participant_id", "uploaded_at", "file_id", "row_no",
]


def roster_replace(roster: DataFrame, normalized: DataFrame, applied: DataFrame) -> DataFrame:
    """Next roster: replaced events hold their applied file's rows, all pending; others are kept."""
    kept = roster.join(applied.select("event_id"), "event_id", "left_anti").select(*ROSTER_COLUMNS)
    new = normalized.join(applied.select("file_id"), "file_id", "left_semi").select(*ROSTER_COLUMNS)
    return kept.unionByName(new)


def reupload_reset_report(roster: DataFrame, normalized: DataFrame, applied: DataFrame) -> DataFrame:
    """Checked-in rows a re-upload drops, and whether the person is listed again.

    Output: roster_id, event_id, registered_participant_id, identifier_value, relisted.
    """
    new_ids = (
        normalized.join(applied.select("file_id"), "file_id", "left_semi")
        .where(F.col("identifier_value") != "Unknown")
        .select("event_id", "identifier_value").distinct().withColumn("relisted", F.lit(True))
    )
    return (
        roster.where(F.col("is_registered"))
        .join(applied.select("event_id"), "event_id", "left_semi")
        .join(new_ids, ["event_id", "identifier_value"], "left")
        .select(F.col("id").alias("roster_id"), "event_id", "registered_participant_id", "identifier_value",
                F.coalesce("relisted", F.lit(False)).alias("relisted"))
    )


def mapping_json(gated: DataFrame) -> Column:
    """The inferred mapping as a JSON document; unmapped roles are JSON null."""
    doc = F.struct(
        F.col("identifier_type"), F.col("identifier_column"),
        F.struct(*[F.col(r) for r in ROLES]).alias("mappings"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def export_documents(report: DataFrame, normalized: DataFrame) -> DataFrame:
    """One JSON document per accepted file, line by line: an object of its ``analysis`` and its ``rows`` (objects of cells).

    ``report`` has file_id and analysis (JSON text). A file's lines stand in
    order in one partition, so a writer streams them into one file without
    holding it. Output: file_id, value.
    """
    file_id = F.coalesce("file_id", F.lit("")).alias("file_id")  # never null, which lets the writer keep the order
    none = F.lit(None).cast(normalized.schema["row_no"].dataType)
    opening = F.concat(F.lit('{"analysis":'), "analysis", F.lit(',"rows":['))
    lines = (
        report.select(file_id, F.lit(0).alias("part"), none.alias("row_no"), opening.alias("value"))
        .union(normalized.select(file_id, F.lit(1), "row_no", F.to_json("raw_data")))
        .union(report.select(file_id, F.lit(2), none, F.lit("]}")))
    )
    follows_row = (F.col("part") == 1) & (F.lag("part").over(Window.partitionBy("file_id").orderBy("part", "row_no")) == 1)
    return (
        lines.withColumn("value", F.concat(F.when(follows_row, ",").otherwise(""), "value"))
        .sortWithinPartitions("file_id", "part", "row_no").select("file_id", "value")
    )


def header_vocabulary(sheet_rows: DataFrame, upload_files: DataFrame, n: int = 5) -> DataFrame:
    """Normalized headers seen across uploads with the role each received ('none' if unmapped).

    Output: header, role, files.
    """
    columns = file_headers(sheet_rows).select("file_id", F.posexplode("header").alias("pos", "column_name"))
    mapping = column_mapping(sheet_rows, upload_files, n)
    assigned = mapping.select(
        "file_id", F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("column_name"))
                                       for r in ROLES])).alias("a")
    ).select("file_id", "a.role", "a.column_name").where(F.col("column_name").isNotNull())
    labelled = columns.join(assigned, ["file_id", "column_name"], "left").select(
        "file_id", normalize_header(F.col("column_name")).alias("header"),
        F.coalesce("role", F.lit("none")).alias("role"),
    )
    return labelled.groupBy("header", "role").agg(F.count_distinct("file_id").alias("files"))
