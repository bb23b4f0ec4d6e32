"""Jobs: the guest-list upload pipeline and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import ingest as I
from rosterflow.plans.documents import write_documents
from rosterflow.plans.params import DEFAULT_NOW, SAMPLE_ROWS
from rosterflow.plans.store import SnapshotStore, version_label
from rosterflow.sources.files import parse_files
from rosterflow.sources.tables import Tables, table_path


def _gated(t: Tables) -> DataFrame:
    return I.upload_file_gate(t.upload_files, t.sheet_rows, None, SAMPLE_ROWS)


def upload_file_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, or rejected with one reason, for every uploaded file."""
    return _gated(Tables(spark, tables_dir)).select("file_id", "event_id", "status")


def sheet_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uploaded file's columns, flagging those filled in its first data row."""
    return I.sheet_columns(Tables(spark, tables_dir).sheet_rows)


def sheet_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first data rows of every file, used to infer its columns."""
    return I.sheet_sample(Tables(spark, tables_dir).sheet_rows, n)


def column_mapping_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source column of each role per file, and the file's identifier."""
    t = Tables(spark, tables_dir)
    return I.column_mapping(t.sheet_rows, t.upload_files, SAMPLE_ROWS)


def _normalized(t: Tables, gated: DataFrame) -> DataFrame:
    return I.roster_normalize(I.data_rows(t.sheet_rows), gated)


def roster_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical pending roster rows of every accepted file."""
    t = Tables(spark, tables_dir)
    return _normalized(t, _gated(t))


def roster_replace(spark: SparkSession, tables_dir: str, store: SnapshotStore | None = None,
                   version: str | None = None) -> DataFrame:
    """The next roster, written as a new version: each event with an accepted upload gets its newest accepted file."""
    t = Tables(spark, tables_dir)
    store = store or SnapshotStore.for_session(spark)
    version = version or version_label("roster_replace", DEFAULT_NOW, spark, tables_dir)
    if store.is_committed(version):
        return store.read("roster", version)
    gated = _gated(t)
    roster = I.roster_replace(t.roster, _normalized(t, gated), I.applied_files(gated))
    return store.write_version(version, {"roster": roster})["roster"]


def reupload_reset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked-in roster rows a re-upload drops, and whether they are listed again."""
    t = Tables(spark, tables_dir)
    gated = _gated(t)
    return I.reupload_reset_report(t.roster, _normalized(t, gated), I.applied_files(gated))


def header_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized headers seen across uploads and the roles they received."""
    t = Tables(spark, tables_dir)
    return I.header_vocabulary(t.sheet_rows, t.upload_files, SAMPLE_ROWS)


def column_role_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned role for every uploaded column, with held-out evaluation."""
    from rosterflow.operators.role_model import column_role_model as model

    t = Tables(spark, tables_dir)
    return model(t.sheet_rows, t.upload_files)


def _rows_loaded(normalized: DataFrame) -> DataFrame:
    return normalized.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_loaded"))


def roster_export_json(spark: SparkSession, tables_dir: str, store: SnapshotStore | None = None,
                       version: str | None = None) -> DataFrame:
    """Per accepted file, its inferred mapping as JSON and the number of rows loaded.

    Also writes one JSON document per accepted file, with its analysis and its
    data rows as objects of their cells.
    """
    t = Tables(spark, tables_dir)
    store = store or SnapshotStore.for_session(spark)
    version = version or version_label("roster_export_json", DEFAULT_NOW, spark, tables_dir)
    if store.is_committed(version):
        return store.read("export_report", version)
    gated = store.write_table(version, "upload_gate", _gated(t))
    accepted = gated.where(F.col("status") == "accepted")
    normalized = _normalized(t, gated)
    report = accepted.select("file_id", I.mapping_json(accepted).alias("analysis")).join(
        _rows_loaded(normalized), "file_id", "left"
    ).select("file_id", "analysis", F.coalesce("rows_loaded", F.lit(0).cast("long")).alias("rows_loaded"))
    report = store.write_table(version, "export_report", report)
    documents = store.attempt_path("roster_export", version, store.attempt(version))
    write_documents(I.export_documents(report, normalized), "file_id", documents)
    store.commit(version, ["upload_gate", "export_report"])
    return report


def roster_upload_ingest(spark: SparkSession, tables_dir: str, store: SnapshotStore | None = None,
                         version: str | None = None) -> DataFrame:
    """The whole upload job; returns the load report, one row per uploaded file.

    Gates every file, infers its mapping, normalizes the accepted files' rows,
    and publishes one version holding the next roster (each event with an
    accepted upload replaced by its newest accepted file), the load report and
    the quarantine of rejected files. Readers see the new roster only once the
    version is committed; a rerun rewrites the same version identically.
    """
    t = Tables(spark, tables_dir)
    store = store or SnapshotStore.for_session(spark)
    version = version or version_label("roster_upload_ingest", DEFAULT_NOW, spark, tables_dir)
    if store.is_committed(version):
        return store.read("ingest_report", version)
    gated = store.write_table(version, "upload_gate", _gated(t))
    applied = I.applied_files(gated)
    normalized = store.write_table(version, "normalized_rows", _normalized(t, gated))
    loaded = _rows_loaded(normalized)
    accepted = F.col("status") == "accepted"
    report = (
        gated.join(loaded, "file_id", "left")
        .join(applied.select("file_id", F.lit(True).alias("_applied")), "file_id", "left")
        .select(
            "file_id", "event_id", "status",
            F.when(accepted, F.col("identifier_type")).alias("identifier_type"),
            F.when(accepted, F.coalesce("rows_loaded", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
            F.coalesce("_applied", F.lit(False)).alias("applied"),
        )
    )
    quarantine = gated.where(~accepted).select("file_id", "path", "event_id", "actor_id", "uploaded_at",
                                               F.col("status").alias("reason"))
    written = store.write_tables(version, {
        "roster": I.roster_replace(t.roster, normalized, applied),
        "ingest_report": report,
        "ingest_quarantine": quarantine,
    })
    report = written["ingest_report"]
    store.commit(version, ["upload_gate", "normalized_rows", "roster", "ingest_report", "ingest_quarantine"])
    return report


def guest_list_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of every uploaded CSV and XLSX guest list, read from its bytes and keyed by its own header.

    ``sources.files.parse_files`` also tells why a file gave no rows.
    """
    files = spark.read.parquet(table_path(tables_dir, "guest_list_files"))
    return parse_files(files).where("reason is null").select("file_id", "row_no", "header", "cells")
