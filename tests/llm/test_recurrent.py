"""The language model: plain counts, sums of its chances, gradients' effect, and texts read in any company."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm import queries, recurrent

ROWS = [(1, "the cat sat on the mat"), (2, "The dog sat"), (3, None), (4, ""), (4, " \t"), (5, "a b " * 300), (None, "rare words here"), (1, "the cat sat on the mat")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, score string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]


def plain(rows, train):
    count = Counter(w for _, t in train for w in words(t))
    total = sum(count.values()) + len(count) + 1
    return [(i, len(words(t)), sum(w in count for w in words(t)), sum(math.log10((count[w] + 1) / total) for w in words(t))) for i, t in rows]


@pytest.mark.parametrize("common", [recurrent.COMMON, 2])
def test_counts_equal_plain_ones(docs, monkeypatch, common):
    monkeypatch.setattr(recurrent, "COMMON", common)  # with 2, almost all counts are joined
    vocabulary, network = recurrent.fit(docs.where("doc_id != 2"))
    got = recurrent.score(docs, vocabulary, network).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    expected = plain(ROWS, [r for r in ROWS if r[0] not in (2, None)])
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key), strict=True):
        assert tuple(a[:3]) == b[:3] and a.base_score == pytest.approx(b[3])
        assert a.score < 0


def test_empty_tables(docs):
    vocabulary, network = recurrent.fit(docs.limit(0))
    scored = recurrent.score(docs, vocabulary, network)
    assert {r.base_score for r in scored.collect()} == {0.0} and recurrent.score(docs.limit(0), vocabulary, network).count() == 0


def trained():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.append((np.arange(n) + rng.integers(5)) % 5 + 1, 0) for n in rng.integers(0, 90, 400)])
    starts = np.append(0, np.flatnonzero(ids == 0)[:-1] + 1)
    network = recurrent.GatedNetwork(np.bincount(ids), len(ids))
    before = network.read(ids, starts, 0).mean()
    for _ in range(30):
        network.read(ids, starts, 0, learn=True)
    return network, ids, starts, before


def test_learns_an_order_and_reads_texts_alike_in_any_company():
    network, ids, starts, before = trained()
    together = network.read(ids, starts, 0)
    assert together.mean() > before / 2
    for a, b in list(zip(starts, np.append(starts[1:], len(ids))))[:20]:
        assert np.allclose(network.read(ids[a:b], np.array([0]), 0), together[a:b], atol=1e-4)
    every = np.arange(recurrent.OTHER + 1)
    chances = network.chances(np.repeat(np.full((1, recurrent.STATE), 0.3, np.float32), len(every), axis=0), every)[0]
    assert np.exp(chances.astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_stream_of_tokens():
    stream, starts = recurrent.token_stream(pa.array(["a B", "", "b"]))
    assert starts.tolist() == [0, 3, 4] and stream[1] == stream[4]
    assert (stream == recurrent.END).tolist() == [False, False, True, True, False, True]


def test_beats_word_counts_on_held_out_documents(spark, sf01):
    sums = queries.score_likelihood(spark, sf01).where("held_out").groupBy().sum("score", "base_score").first()
    assert sums[0] > 0.97 * sums[1]
