"""Jobs over a folder of tables; each takes (spark, tables_dir) and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm import decontamination, language, licenses, packing, personal, quality, recurrent, sharding, simhash, toxicity, winnowing
from rosterflow.llm.common import number_rows
from rosterflow.sources.tables import table_path

SHARDS = 24


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts all documents, in order of id, into 24 contiguous shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus 8 for its id; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(sized, "size", [F.col("doc_id")], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every document and an edited copy, to show how likeness falls with an edit.

    The edited copy keeps a text's first half; the rest is the beginning of the
    next document by descending id (the first one follows the last). Rows that
    share an id, null included, are documents of their own, in order of their texts' hashes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables_dir).select(F.struct("doc_id").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    copy = F.row_number().over(Window.partitionBy("id").orderBy("text_hash")).alias("copy")
    sizes = docs.select("id", "text_hash", F.length("text").cast("long").alias("n_chars")).select("id", copy, "n_chars")
    order = number_rows(sizes, [F.col("id").desc(), F.col("copy")])
    following = order.select(F.col("row_index").alias("next_index"), F.col("id").alias("next_id"), F.col("copy").alias("next_copy"))
    pairs = order.select(
        "n_chars", F.col("id").alias("before"), F.col("copy").alias("before_copy"), ((F.col("row_index") + 1) % F.col("row_total")).alias("next_index")
    ).join(following, "next_index")
    # Both joins below take the texts by id alone, so that they are shuffled once; the copy is compared as a difference for that.
    printed = docs.select("id", "text", "text_hash", winnowing.fingerprint(F.col("text")).alias("prints")).select("id", "text", "prints", copy)
    after = pairs.join(printed, (F.col("next_id") == F.col("id")) & (F.col("next_copy") - F.col("copy") == 0)).select(
        "before",
        "before_copy",
        "n_chars",
        F.substring("text", F.lit(1), F.floor(F.col("n_chars") / 2).cast("int")).alias("head"),
        F.col("prints").alias("next_prints"),
    )
    edited = (
        printed.join(after, (F.col("id") == F.col("before")) & (F.col("copy") - F.col("before_copy") == 0))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.ceil(F.col("n_chars") / 2).cast("int")), "head"))
        .select("id.doc_id", "n_chars", "prints", "next_prints", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                winnowing.fingerprint(F.col("edited")).alias("edited_prints"))
    )
    return edited.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        winnowing.as_text(F.col("prints")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        winnowing.likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )


def tokenizer_file() -> str:
    """The vocabulary that packing uses, in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most 2048 with little padding."""
    pieces = packing.token_pieces(documents(spark, tables_dir), tokenizer_file(), keep_ids=False)
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def held_out(parts: int, part: int):
    """Whether a document is kept for testing: by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies (at most 3 of 64 bits apart, over 3-word shingles)."""
    found = simhash.near_duplicates(documents(spark, tables_dir), gram=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds of them that aren't held out."""
    docs = documents(spark, tables_dir)
    net = language.fit(docs.where(~held_out(3, 1)))
    found = docs.select("doc_id", language.predict(F.col("text"), net).alias("found"))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, so that it can be kept out of training."""
    return decontamination.find_items(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document, by fixed patterns and by a learned field."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", personal.find_spans(F.col("text"), personal.fit(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s["base"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of the four fifths that aren't held out."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out(5, 0))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in a document, with the matched share of its words and where it stands."""
    found = documents(spark, tables_dir).select("doc_id", F.explode(licenses.find_licenses(F.col("text"))).alias("found"))
    return found.select("doc_id", "found.*")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document from its text and its metadata, learned from the labelled ones and their neighbours."""
    docs = documents(spark, tables_dir)
    model = quality.fit(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.score(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned from the six sevenths of them that aren't held out.

    ``base_score`` is what word counts alone give, to compare the model with.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    vocabulary, network = recurrent.fit(docs.where(~held_out(7, 2)))
    return recurrent.score(docs, vocabulary, network).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
