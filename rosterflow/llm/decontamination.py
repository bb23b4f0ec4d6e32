"""Benchmark passages inside documents: SimHash of item-sized windows, then exact similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import HashSet, shingles, split_words

GRAM = 5
SIMILARITY = 0.8
#: Largest distance of fingerprints that is verified. At similarity 0.8 about 10 of 64 bits differ, with a deviation of 3.
RADIUS = 20
#: Items searched for in one pass over the documents.
ITEMS = 10_000


def fingerprint_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set bits before each shingle."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1)


class Items:
    """Benchmark items of one word count, by the eight 8-bit blocks of their fingerprints.

    Fingerprints within RADIUS differ in at most RADIUS // 8 bits of some
    block, so the items near each block value hold every item within RADIUS.
    """

    def __init__(self, grams: list[np.ndarray], ids: list[int]):
        self.ids = ids
        self.counts = [Counter(g.tolist()) for g in grams]
        self.prints = pack_bits(np.stack([2 * fingerprint_sums(g)[-1] > len(g) for g in grams]))
        values = np.arange(256, dtype=np.uint8)
        self.near = [np.bitwise_count(values[:, None] ^ self.prints[:, j]) <= RADIUS // 8 for j in range(8)]

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        maybe = np.zeros((len(prints), len(self.ids)), bool)
        for j in range(8):
            maybe |= self.near[j][prints[:, j]]
        window, item = np.nonzero(maybe)
        close = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1) <= RADIUS
        return window[close], item[close]


def similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, each weighted by how often it occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def search(texts: pa.StringArray, by_length: dict[int, Items], known: dict[int, HashSet]) -> Iterator[tuple[int, int, int, int, float]]:
    """Row, item, first word, words and similarity of the best window of each item in each text."""
    for words in split_words(texts):
        best: dict[tuple[int, int], tuple] = {}
        firsts = np.searchsorted(words.row, np.arange(words.row[0], words.row[-1] + 2))
        for gram, hashes in known.items():
            at, h = shingles(words, gram)
            hits = hashes.find(h)  # a window without any shingle of an item is not similar to it
            rows = words.row[at[hits]]
            for row in np.unique(rows):
                low, high = np.searchsorted(at, [firsts[row - words.row[0]], firsts[row - words.row[0] + 1]])
                own, places = h[low:high], hits[rows == row] - low
                # Only the stretches around the hits are fingerprinted.
                for stretch in np.split(places, np.flatnonzero(np.diff(places) > 2 * max(by_length)) + 1):
                    begin = max(int(stretch[0]) - max(by_length), 0)
                    part = own[begin : int(stretch[-1]) + max(by_length) + 1]
                    sums, hit = fingerprint_sums(part), np.zeros(len(part) + 1, np.int64)
                    hit[stretch - begin + 1] = 1
                    hit = np.cumsum(hit)
                    for length, items in by_length.items():
                        size = max(length - gram + 1, 1)
                        if min(length, GRAM) != gram or len(part) < size:
                            continue
                        windows = np.flatnonzero(hit[size:] > hit[:-size])
                        prints = pack_bits(2 * (sums[windows + size] - sums[windows]) > size)
                        for w, i in zip(*items.within(prints)):
                            start = int(windows[w])
                            s = similarity(Counter(part[start : start + size].tolist()), items.counts[i])
                            key = (int(row), items.ids[i])
                            if s >= SIMILARITY and s > best.get(key, (0,))[0]:
                                best[key] = (s, begin + start, length)
        for (row, item), (s, start, length) in best.items():
            yield row, item, start, length, s


def item_matches(text: Column, benchmark: DataFrame) -> Column:
    """Benchmark items in a text: an array of ``item_id``, ``first_word``, ``words`` and ``similarity``.

    A window of the text with as many words as the item is a match if their
    five-word shingles, weighted by their counts, are at least 0.8 similar. Each
    item counts once, by its best window, the first of equal ones. An item of fewer than five
    words is one shingle. Items and texts without words, null ones among them,
    match nothing. ``benchmark`` has ``item_id`` (a whole number) and ``text``; it is
    searched for in blocks of items, so a large one costs a longer search, not more memory.
    """
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(-(-items.count() // ITEMS), 1)
    kind = "array<struct<item_id:long,first_word:long,words:long,similarity:double>>"

    def block_matches(rows: list) -> Column:
        grouped: dict[int, list] = {}
        for r in rows:
            for w in split_words(pa.array([r.text])):
                grouped.setdefault(len(w.hash), []).append((r.item_id, shingles(w, min(len(w.hash), GRAM))[1]))
        by_length = {n: Items([g for _, g in x], [i for i, _ in x]) for n, x in grouped.items()}
        known = {g: HashSet(np.concatenate([h for n, x in grouped.items() if min(n, GRAM) == g for _, h in x])) for g in {min(n, GRAM) for n in grouped}}

        @F.arrow_udf(kind)
        def match(texts: pa.Array) -> pa.Array:
            found = sorted(search(texts, by_length, known))
            row = np.array([f[0] for f in found], np.int64)
            values = [np.array([f[k] for f in found], np.float64 if k == 4 else np.int64) for k in range(1, 5)]
            ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(v) for v in values], ["item_id", "first_word", "words", "similarity"]))

        return match(text)

    return F.concat(*[block_matches(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()) for b in range(blocks)])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and the match of every benchmark item found in a document; repeated rows of ``docs`` are repeated."""
    return docs.select("doc_id", F.explode(item_matches(F.col("text"), benchmark)).alias("match")).select("doc_id", "match.*")
