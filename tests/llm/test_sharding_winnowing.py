"""Shards against a sequential cut, fingerprints against a window-by-window search."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import queries, sharding, winnowing


@pytest.fixture()
def tables(spark, scratch):
    def make(rows):
        path = f"{scratch}/{len(rows)}-{random.random()}"
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
        return path

    return make


def test_shards_are_contiguous_and_balanced(spark, tables):
    rng = random.Random(1)
    rows = [(i, None if i % 50 == 3 else "é" * rng.randrange(0, 60), "x") for i in range(2000)]
    got = sorted(queries.shard_documents(spark, tables(rows)).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in got] == [len((t or "").encode()) + 8 for _, t, _ in rows]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    totals, slots = [0] * 24, [0] * 24
    for r in got:
        assert r.slot == slots[r.shard] and r.grown_shard is None
        totals[r.shard] += r.size
        slots[r.shard] += 1
    assert max(totals) - min(totals) <= 2 * max(r.size for r in got)


def test_shards_of_odd_rows(spark):
    schema = "k long, size long, slot string, row string"
    assert sharding.assign_shards(spark.createDataFrame([], schema), "size", [F.col("k")], 3).count() == 0
    rows = [(None, None, "a", "b"), (1, 5, "a", "b"), (1, 5, "a", "b"), (1, -2, None, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, schema), "size", [F.col("k")], 2)
    assert got.columns == ["k", "size", "row", "shard", "slot"]
    assert got.count() == 4 and {(r.shard, r.slot) for r in got.collect()} in ({(0, 0), (0, 1), (1, 0), (1, 1)}, {(0, 0), (0, 1), (0, 2), (1, 0)})


def test_winnow_matches_search_of_every_window(spark):
    rng = random.Random(2)
    texts = ["", None, "one", " Two  words", "a a a a a a a a a a a a a a", *(" ".join(rng.choice("ab") for _ in range(rng.randrange(40))) for _ in range(60))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    words = F.split(F.lower(F.coalesce("t", F.lit(""))), r"\s+")
    grams = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))), lambda i: F.xxhash64(
        *[F.when(i + j < F.size(words), F.xxhash64(F.get(words, i + j))) for j in range(3)]).bitwiseAND(F.lit(0xFFFFFFFF)))
    for r in df.select("t", grams.alias("g"), winnowing.entries(winnowing.winnow(F.col("t"), 3, 4)).alias("got")).collect():
        want = []
        for start in range(max(len(r.g) - 3, 1)):
            part = r.g[start : start + 4]
            at = start + max(i for i, h in enumerate(part) if h == min(part))
            if (r.g[at], at) not in want:
                want.append((r.g[at], at))
        assert [(e["hash"], e["position"]) for e in r.got] == want


def test_short_texts_stay_alike_after_an_edit(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(8))
    rows = []
    for n in [*range(4, 60)] * 3:
        text = [word() for _ in range(n)]
        rows += [(" ".join(text), " ".join(text[: (n + 1) // 2] + [word() for _ in range(n // 2 + k)])) for k in (-1, 0, 2)]
    a, b = (winnowing.fingerprint(F.col(c)) for c in "ab")
    assert spark.createDataFrame(rows, "a string, b string").where(winnowing.likeness(a, b) == 0).count() == 0


def test_texts_of_any_length_stay_alike_without_their_last_word(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(8))
    texts = [(n, [word() for _ in range(n)]) for n in range(20, 101) for _ in range(20)]
    df = spark.createDataFrame([(n, " ".join(t), " ".join(t[:-1])) for n, t in texts], "n int, a string, b string")
    alike = winnowing.likeness(*(winnowing.fingerprint(F.col(c)) for c in "ab"))
    means = df.groupBy("n").agg(F.avg(alike).alias("mean"), F.min(alike).alias("least")).collect()
    assert len(means) == 81 and min(r["mean"] for r in means) > 0.8 and min(r["least"] for r in means) > 0.3


def test_edited_documents(spark, tables):
    rows = [(1, "abcde", "x"), (2, None, "x"), (3, "ñandú uno dos tres", "x"), (4, "abcde", "x")]
    got = {r.doc_id: r for r in queries.fingerprint_documents(spark, tables(rows)).collect()}
    edited = {4: "abcña", 3: "ñandú uno", 2: "", 1: "abcab"}
    assert {k: r.edited_sha256 for k, r in got.items()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in edited.items()}
    assert got[1].fingerprint == got[4].fingerprint != got[3].fingerprint
    assert got[1].near_next == 1.0 and got[2].near_edited == 1.0 and got[3].n_chars == 18
    assert queries.fingerprint_documents(spark, tables([])).count() == 0


def test_rows_that_share_an_id_are_edited_once_each(spark, tables):
    rows = [(1, "abcd", "x"), (1, "abcd", "x"), (1, "efgh", "x"), (None, "ijkl", "x"), (None, None, "x")]
    got = queries.fingerprint_documents(spark, tables(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 4), (1, 4), (1, 4), (1, 4)]
