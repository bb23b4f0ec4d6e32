"""Runs of repeated words in texts (``a b a b a b a b``), found by a suffix automaton, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.llm.words import shingles, split_words

#: A run has at least LEAST words and repeats its period at least REPEATS times.
LEAST = 6
REPEATS = 4
#: Every this many consecutive words of a run recur in it.
GRAM = 5
#: Texts split into words at a time.
ROWS = 250


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """For each state the length of its longest string and its suffix link, and the state of every prefix."""
    steps, length, link, prefixes = [{}], [0], [-1], []
    last = 0
    for word in words:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if length[to] > length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = link[at]
                link[to] = to = copy
            link[new] = to
        last = new
        prefixes.append(new)
    return length, link, prefixes


def heavy_chains(length: list[int], link: list[int]) -> list[int]:
    """The top state of each state's chain; a chain goes on to the child with the most states below it."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for s in reversed(order[1:]):
        size[link[s]] += size[s]
        if not heavy[link[s]] or size[s] > size[heavy[link[s]]]:
            heavy[link[s]] = s
    top = list(range(len(link)))
    for s in order[1:]:
        if heavy[link[s]] == s:
            top[s] = top[link[s]]
    return top


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period.

    The words are appended one by one. The states on the way from a prefix to the
    root are its suffixes; each is coloured with the place where it last ended.
    A link-cut access recolours the way, segment by segment. If a segment's colour
    is no further back than its longest suffix is long, the two
    ends bound a square, and both its sides are as long as the text allows.
    """
    length, link, prefixes = suffix_automaton(words)
    top = heavy_chains(length, link)
    segments: dict[int, list[tuple[int, int]]] = {}
    runs = []
    for end, state in enumerate(prefixes):
        seen = -1
        while state > 0:
            chain, reach = top[state], length[state]
            stack = segments.setdefault(chain, [])
            while stack:
                deepest, before = stack[-1]
                period, shared = end - before, min(deepest, reach)
                if before != seen and shared >= (REPEATS - 1) * period and shared + period >= LEAST:
                    if end + 1 == len(words) or words[end + 1] != words[end + 1 - period]:
                        runs.append((end + 1 - shared - period, shared + period, period))
                seen = before
                if deepest > reach:
                    break
                stack.pop()
            stack.append((reach, end))
            state = link[chain]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _stretches(texts: pa.StringArray) -> Iterator[tuple[int, int, int]]:
    """Row, first word and end of every stretch of words that can hold a run: all their GRAM words in a row recur in the text."""
    for words in split_words(texts):
        first, hashes = shingles(words, GRAM)
        if not len(first):
            continue
        row = words.row[first]
        order = np.lexsort((hashes, row))
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
        recurs = np.zeros(len(words.row), bool)
        recurs[first[order[1:][same]]] = recurs[first[order[:-1][same]]] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], recurs.astype(np.int8), [0]])))
        base = np.searchsorted(words.row, words.row)
        for start, stop in edges.reshape(-1, 2).tolist():
            if stop - start + GRAM - 1 >= LEAST:
                at = int(base[start])
                yield int(words.row[start]), start - at, stop - at + GRAM - 1


def runs_and_rest(text: Column) -> Column:
    """The periodic runs of a text, and the text without their repeats, as a struct of ``runs`` and ``collapsed``.

    Words are split at ASCII white space and compared exactly. A run is a stretch
    of at least 6 words that repeats its smallest period (``period`` words) at
    least 4 times, in part at the end, and can't be extended; ``start`` counts words from 0.
    ``collapsed`` has every word that isn't in a run after its first period,
    joined by one space. A null or empty text has no runs and an empty rest.
    Runs may overlap; all are reported.
    """

    def some(texts: pa.Array) -> tuple[list[list[dict]], list[str]]:
        split = [(t or "").encode().split() for t in texts.to_pylist()]
        runs: list[list[dict]] = [[] for _ in split]
        keep = {}
        for row, start, stop in _stretches(texts):
            for at, length, period in find_runs(split[row][start:stop]):
                runs[row].append({"start": start + at, "length": length, "period": period})
                keep.setdefault(row, np.ones(len(split[row]), bool))[start + at + period : start + at + length] = False
        for row, kept in keep.items():
            split[row] = [split[row][i] for i in np.flatnonzero(kept)]
        return runs, [b" ".join(words).decode() for words in split]

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def collapse(texts: pa.Array) -> pa.Array:
        parts = [some(texts[i : i + ROWS]) for i in range(0, len(texts), ROWS)]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        runs = pa.array([r for part in parts for r in part[0]], kind)
        return pa.StructArray.from_arrays([runs, pa.array([t for part in parts for t in part[1]], pa.string())], ["runs", "collapsed"])

    return collapse(text)
