"""Periodic runs against a search of every start and period."""

import random

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import periodic


def plain_runs(words):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and not any(
                all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period)
            ):
                found.append((start, end - start, period))
            start = max(end - period + 1, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(5)
    made = [None, "", "  ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a b a b a b a", "\ta b\na b a b  a b ", "é é é é é é é"]
    for _ in range(400):
        words = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at, part = rng.randrange(len(words) + 1), [rng.choice("abcdef") for _ in range(rng.randrange(1, 9))]
            words[at:at] = (part * 7)[: rng.randrange(1, 7 * len(part) + 1)]
        made.append(" ".join(words))
    return made


def test_runs_equal_a_search_of_every_start():
    for text in texts():
        words = (text or "").split()
        assert periodic.find_runs(words) == plain_runs(words), text


def test_texts_without_their_repeats(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "id int, text string").repartition(3)
    for r in df.select("text", periodic.runs_and_rest(F.col("text")).alias("found")).collect():
        words = (r.text or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r.found.runs] == runs, r.text
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("words, runs", [(["a"] * 50_000, [(0, 50_000, 1)]), ([str(i % 9000) for i in range(40_000)], [(0, 40_000, 9000)])])
def test_long_texts(words, runs):
    assert periodic.find_runs(words) == runs
