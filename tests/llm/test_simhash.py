"""Near copies against a search of all pairs."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from rosterflow.llm import simhash
from rosterflow.operators.components import connected_components


def roots(nodes, pairs):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_any_few_bits_are_outside_a_mask():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        assert any(all(not m >> b & 1 for b in bits) for m in masks)


def test_components(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    want = roots({n for p in pairs for n in p}, pairs)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n in got} and all(a in got for a, b in pairs if a != b)


@pytest.mark.parametrize("part", [4096, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(6)
    texts = [None, "", " \t", "One", "one", "a\x0bb", "a b", "Éa b c d"]
    for _ in range(12):
        words = [rng.choice("abcdefghij") for _ in range(90)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(90)] = "X"
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(20, texts[20], "y")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert len(got) == len(rows)

    def slow(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = [slow(t) for t in texts]
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (bits[a] ^ bits[b]).bit_count() <= 3]
    want = roots(range(len(texts)), pairs)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (bits[i], want[i]) for i in want}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_forest_joins_what_links_join():
    rng = np.random.default_rng(1)
    bits = np.unique(rng.integers(0, 1 << 9, 200).astype(np.uint64))
    links = [(int(a), int(b)) for x in simhash.forest(bits, 1) for a, b in zip(*x)]
    every = [(a, b) for a, b in itertools.combinations(bits.tolist(), 2) if (a ^ b).bit_count() <= 1]
    assert roots(bits.tolist(), links) == roots(bits.tolist(), every) and len(links) < len(bits)
