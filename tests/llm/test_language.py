"""Held-out accuracy of the language network."""

from pyspark.sql import functions as F

from rosterflow.llm import language, queries


def test_held_out_accuracy(spark, sf01):
    got = queries.identify_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "n_chars"), "doc_id")
    right = got.where("held_out and n_chars > 30").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"), (4, "12 34", "en"), (5, "", None), (5, "", None)], "doc_id long, text string, lang string")
    net = language.fit(docs, rows=10)
    got = sorted(tuple(r) for r in docs.select("doc_id", language.predict(docs.text, net)["lang"]).collect())
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "und")]
    assert docs.limit(0).select(language.predict(docs.text, net)).count() == 0
    assert language.fit(docs.where("lang is null")) is None
    assert docs.select(language.predict(docs.text, None).alias("p")).select("p.*").distinct().collect() == [("und", 0.0)]
