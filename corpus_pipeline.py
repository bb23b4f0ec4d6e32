"""A training corpus from raw documents: known language, one of each near copy, no benchmark passages, no personal data, packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import decontamination, language, packing, personal, simhash
from rosterflow.llm.common import materialize
from rosterflow.llm.queries import documents, tokenizer_file
from rosterflow.sources.tables import table_path

#: Least score of a language; texts below are too mixed or too odd to tell.
LEAST_SCORE = 0.5


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters or without a clear language, and names the language where it is missing."""
    found = docs.withColumn("_found", language.predict(F.col("text"), language.fit(docs)))
    kept = found.where(F.col("_found.lang") != "und").where(F.col("_found.score") >= LEAST_SCORE)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Different texts under one id are documents of their own.
    """
    identity = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = simhash.near_duplicates(docs.select(identity.alias("doc_id"), "text"), gram=3, radius=3)
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    return docs.withColumn("_first", identity).join(firsts, "_first", "left_semi").dropDuplicates(["_first"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return docs.where(F.size(decontamination.item_matches(F.col("text"), benchmark)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows."""
    masked = docs.withColumn("text", personal.redact(F.col("text"), personal.fit(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces placed in training sequences of at most 2048."""
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file()))
    return packed.select("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids")


STAGES = [
    ("language", keep_known_language),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written once and read by the next stage."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
