"""License notices with gaps and changes, and held-out accuracy of the quality score."""

import numpy as np
from pyspark.sql import functions as F

from rosterflow.llm import licenses, queries, quality


def test_notices(spark):
    texts = [None, "", "É text.\nLicensed under the Apache License, Version 2.0.", "released UNDER the MIT license and Licensed under CC BY-NC 4.0",
             "This work is (c) licensed under the GNU General Public License version 3", "Licensed under the terms below", "x " * 3000 + dict(licenses.NOTICES)["ISC"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.f for r in docs.select("doc_id", licenses.find_licenses(docs.text).alias("f")).collect()}
    assert [[x["license"] for x in got[i]] for i in range(7)] == [[], [], ["Apache-2.0"], ["MIT", "CC-BY-NC-4.0"], ["GPL-3.0"], [], ["ISC"]]
    assert texts[2][got[2][0]["start"] : got[2][0]["end"]] == texts[2][8:-1] and got[4][0]["coverage"] == 1.0
    assert docs.limit(0).select(licenses.find_licenses(docs.text)).count() == 0


def test_licenses_are_told_apart(spark):
    header = "This program " + licenses.GNU
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    bsd = f"{licenses.BSD}:\n1. {licenses.KEEP.replace('disclaimer. ', 'disclaimer.  2. ')}\n"
    texts = {
        "Licensed under the GNU General Public License, version 2": ["GPL-2.0"], "licensed under the GNU General Public License, version 1": [],
        header.format("General", "3"): ["GPL-3.0"], header.format("General", "2").replace(":", ";"): ["GPL-2.0"],
        header.format("Lesser General", "2.1"): ["LGPL-2.1"], header.format("Affero General", "3"): ["AGPL-3.0"],
        commons.format(""): ["CC-BY-4.0"], commons.format("-NonCommercial"): ["CC-BY-NC-4.0"], commons.format("-ShareAlike"): ["CC-BY-SA-4.0"],
        "Released under MIT License": ["MIT"], "Licensed under the Apache License, Version 1.1": [], "This program is free software for all": [],
        f"{bsd} {licenses.AS_IS}": ["BSD-2-Clause"], f"{bsd} 3. {licenses.ENDORSE}\n{licenses.AS_IS}": ["BSD-3-Clause"], licenses.BSD: ["BSD"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select("text", licenses.find_licenses(docs.text)["license"].alias("names")).collect()
    assert {r["text"]: r["names"] for r in found} == texts


def test_alignment_equals_the_longest_common_subsequence():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(1, licenses.BAND)).astype(np.uint64) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert licenses.align(a, b, 0)[0] == best[-1, -1]


def test_held_out_quality(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    got = quality.score(docs.where(held), quality.fit(docs, labels.where(~held))).join(labels, "doc_id").toPandas()
    assert ((got.score >= 0.5) == got.quality).mean() > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, 1), (2, "", "", "", -1, 1), (2, "", "", "", -1, 1), (3, "good text", "s", "en", 9, 1)],
                                 "doc_id int, text string, source string, lang string, n_chars long, score int")
    model = quality.fit(docs, spark.createDataFrame([(1, 0), (3, 1), (2, None)], "doc_id int, quality int"))
    assert quality.score(docs, model).where("score between 0 and 1").count() == 4 and quality.score(docs.limit(0), model).count() == 0
    unlabelled = quality.fit(docs, spark.createDataFrame([], "doc_id int, quality int"))
    assert [r.score for r in quality.score(docs, unlabelled).collect()] == [0.5] * 4
