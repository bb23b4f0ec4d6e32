"""The manifest against a tree built node by node, and proofs of altered rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import manifest

SCHEMA = "id long, origin string, body string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, body):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], body)))


def plain_tree(level):
    """The top of a tree and, for each leaf, the siblings before and after it at every level."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        runs = [level[k : k + 16] for k in range(0, len(level), 16)]
        for i, p in enumerate(at):
            run = runs[p // 16]
            paths[i].append(("".join(run[: p % 16]), "".join(run[p % 16 + 1 :])))
            at[i] = p // 16
        level = [sha("".join(run)) for run in runs]
    return level[0], paths


def plain_proofs(rows, now):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[2])))
    trees = [plain_tree([leaf(r, r[2]) for r in groups[g]]) for g in names]
    root, over = plain_tree([t[0] for t in trees])
    for g, (top, paths), upper in zip(names, trees, over):
        for r, path in zip(groups[g], paths):
            folded, proof = leaf(r, now(r)), ""
            for before, after in path + upper:
                folded, proof = sha(before + folded + after), proof + before + after
            yield r[0], leaf(r, r[2]), top, root, sha(proof), folded, folded == root


def proofs(spark, rows, now):
    digest = lambda c: manifest.row_digest(F.col("id"), F.col("origin"), F.col(c))
    df = spark.createDataFrame([(*r, "own", now(r)) for r in rows], SCHEMA + ", now string").withColumn("received", digest("now"))
    return manifest.verify(manifest.build(df, digest("body"), F.col("origin"), [F.col("id")]), "received")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 1, "b": 16, "é": 300, "c": 33}, {str(i): 1 + i % 3 for i in range(40)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(200)]), g, rng.choice([None, "", "Text", "ñandú", str(i)])) for g, n in sizes.items() for i in range(n)]
    now = lambda r: r[2].lower() if r[2] else r[2]
    got = proofs(spark, rows, now)
    columns = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert got.columns == ["id", "origin", "body", "now", "received", *columns[1:]]
    assert sorted(map(str, map(tuple, got.select(columns).collect()))) == sorted(map(str, plain_proofs(rows, now)))


def test_no_rows_have_no_proofs(spark):
    assert proofs(spark, [], lambda r: r[2]).count() == 0


def test_values_that_join_to_the_same_text_differ(spark):
    row = spark.createDataFrame([("ab", "c", "a", "bc", None)], "a string, b string, c string, d string, e string")
    digests = [manifest.row_digest(*map(F.col, p)) for p in (("a", "b"), ("c", "d"), ("a", "e"), ("e", "a"))]
    assert len(set(row.select(*digests).first())) == 4
