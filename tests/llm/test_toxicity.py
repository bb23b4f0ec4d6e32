"""Restored spellings, and held-out accuracy of the score."""

import numpy as np
from pyspark.sql import functions as F

from rosterflow.llm import queries, toxicity


def test_disguised_words_are_restored(spark):
    text = "a stupid moron and an idiot, the loser said in a pathetic voice to those in the station " * 30
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    r = toxicity.Restorer(toxicity.letter_counts(docs))
    assert r.restore("He is $tup1d, a m0r0n! s t u p i d; i.d.i.o.t and a loooser") == "He is stupid, a moron stupid; idiot and a loser"
    assert r.restore("Plain text stays, 3 of 10.") == "Plain text stays, 3 of 10."
    # Disguises made up for the test: signs among spaced letters and at a word's end, and long ones.
    assert r.restore("s t u p 1 d, 1 d 1 0 t; 1 2 3 4") == "stupid, idiot; 1 2 3 4"
    assert r.restore("an idio7") == "an idio idiot" and r.restore("a$$").split()[-1] == "ass"
    assert r.restore("l" + "o" * 90 + "ser") == "loser"
    assert "stupidmoron" in r.restore(" ".join("thestupidmoronandanidiotthelosersaid")).replace(" ", "")


def test_held_out_scores(spark, sf01, data_root):
    tables = f"{data_root}/sf0.1"
    got = queries.score_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    assert ((got.score >= 0.5) == got.predicted).all() and got.score.between(0, 1).all()
    rank = got.score.rank()
    n1, n0 = (got.toxic == 1).sum(), (got.toxic == 0).sum()
    auc = (rank[got.toxic == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    print("auc", auc, "accuracy", (got.predicted == got.toxic).mean(), "recall", got.predicted[got.toxic == 1].mean())
    assert auc > 0.95 and (got.predicted == got.toxic).mean() > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 0), (2, "", 0), (3, "x" * 50_000, 1)], "doc_id int, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id int, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, labels)).count() == 4
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels.limit(0))).count() == 0
