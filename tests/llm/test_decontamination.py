"""Word hashes and benchmark matches against direct searches."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from rosterflow.llm import decontamination, words


def test_words_of_a_batch(monkeypatch):
    monkeypatch.setattr(words, "BLOCK", 50)
    rng = random.Random(3)
    texts = [None, "", " a", "a", "b A", *("".join(rng.choice("abé \n") for _ in range(rng.randrange(300))) for _ in range(60)), ""]
    got, hashes = {}, {}
    for w in words.split_words(pa.array(["zz", *texts]).slice(1)):
        for row, start, end, h in zip(w.row, w.start, w.end, w.hash):
            word = texts[row].encode()[start:end]
            got.setdefault(int(row), []).append(word)
            assert hashes.setdefault(word.lower(), h) == h
    assert got == {i: t.encode().split() for i, t in enumerate(texts) if t and t.split()}
    assert len(set(hashes.values())) == len(hashes)
    assert list(words.split_words(pa.array([], pa.string()))) == []


def test_items_found_in_documents(spark):
    rng = random.Random(8)
    make = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") for _ in range(n)]
    items = {i: make(n) for i, n in enumerate([3, 7, 15, 40, 40, 59])}
    docs = []
    for i in range(40):
        passage = list(items[i % 6])
        if i % 3 == 1:
            passage[0] = "changed"
        if i % 3 == 2 and len(passage) > 30:
            passage[20:22] = ["new"]
        docs.append((i, " \n".join(make(i * 3) + (passage if i % 7 else []) + make(50 - i)), 1))
    docs += [(90, None, 1), (91, "", 1), (5, docs[5][1], 1)]
    frame = spark.createDataFrame(docs, "doc_id int, text string, item_id int")
    bench = spark.createDataFrame([*((i, " ".join(w).upper()) for i, w in items.items()), (7, None), (8, " "), (1, " ".join(items[1]).upper())], "item_id int, text string")
    want = Counter()
    for i, text, _ in docs:
        tokens = (text or "").split()
        for k, item in items.items():
            grams = lambda t: Counter(tuple(t[j : j + 5]) for j in range(max(len(t) - 4, 1)))
            if any(decontamination.similarity(grams(tokens[s : s + len(item)]), grams(item)) >= 0.8 for s in range(len(tokens) - len(item) + 1)):
                want[i, k] += 1
    got = decontamination.find_items(frame, bench)
    assert Counter((r.doc_id, r.item_id) for r in got.collect()) == want and len(want) > 20
    assert decontamination.find_items(frame, bench.limit(0)).count() == 0 == decontamination.find_items(frame.limit(0), bench).count()
