"""License notices in texts: winnowed fingerprints pick candidates, a banded alignment measures them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.llm.words import HashSet, Words, shingles, split_words

#: The conditions of the BSD licenses, and the usual header of the GNU ones.
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
KEEP = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
ENDORSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
AS_IS = "This software is provided by the copyright holders and contributors as is"
GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
#: GNU licenses by name and version, and the parts of Creative Commons names.
GNU_NAMES = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}

#: Licenses and notices as they word them; a license may have several.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", BSD),
    ("BSD-2-Clause", f"{BSD}: {KEEP} {AS_IS}"),
    ("BSD-3-Clause", f"{BSD}: {KEEP} {ENDORSE} {AS_IS}"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Released under MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
for _short, (_name, _versions) in GNU_NAMES.items():
    for _v in _versions:
        _license = f"{_short}-{_v if '.' in _v else _v + '.0'}"
        NOTICES += [(_license, GNU.format(_name, _v)), (_license, f"licensed under the GNU {_name} Public License, version {_v}")]
for _parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _name = "-".join(COMMONS[p] for p in _parts.split("-"))
    NOTICES += [(f"CC-{_parts}-4.0", f"licensed under a Creative Commons {_name} 4.0 International License"), (f"CC-{_parts}-4.0", f"Licensed under CC {_parts} 4.0")]
GRAM = 3
WINDOW = 2
#: How far an alignment may drift from the diagonal of the fingerprints, in words.
BAND = 8
#: Least share of a notice's words that must be matched in order.
COVERAGE = 0.8
#: Words are separated by white space and punctuation.
APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def winnowed(hashes: np.ndarray) -> list[int]:
    """Places of the smallest hash of each window, the rightmost of equal ones."""
    starts = range(max(len(hashes) - WINDOW + 1, 1))
    return sorted({s + max(np.flatnonzero(hashes[s : s + WINDOW] == hashes[s : s + WINDOW].min())) for s in starts})


def align(notice: np.ndarray, text: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """Most words matched in order within the band around a diagonal, and the first and last of them in ``text``."""
    width = 2 * BAND + 1
    above: list[tuple[int, int, int]] = [(0, 0, 0)] * (width + 1)  # matches, minus the first and last place
    for i, word in enumerate(notice):
        row = [(0, 0, 0)]
        for k in range(width):
            j = i + diagonal + k - BAND
            best = max(above[k + 1], row[-1]) if k + 1 < width else row[-1]
            if 0 <= j < len(text) and text[j] == word:
                n, first, _ = above[k]
                best = max(best, (n + 1, first if n else -j, -j))
            row.append(best)
        above = [*row[1:], (0, 0, 0)]
    n, first, last = max(above)
    return n, -first, -last


class Index:
    """Templates by the hashes of their winnowed shingles."""

    def __init__(self) -> None:
        self.words = [next(split_words(pa.array([t]), APART)).hash for _, t in NOTICES]
        self.numbers = [next(split_words(pa.array([re.sub(r"[^0-9]+", " ", t) + " 0"]), APART)).hash[:-1] for _, t in NOTICES]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(NOTICES):
            grams = shingles(next(split_words(pa.array([text]), APART)), GRAM)[1]
            for at in winnowed(grams):
                self.places.setdefault(int(grams[at]), []).append((k, at))
        self.known = HashSet(np.array(list(self.places), np.uint64))

    def notices(self, words: Words) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, template, coverage, first and last byte of every notice; of overlapping ones the one with the most words matched, less those that only it or the text has.

        A notice's version numbers must all be matched.
        """
        at, grams = shingles(words, GRAM)
        found, tried = set(), set()
        for hit in self.known.find(grams):
            row = words.row[at[hit]]
            low, high = np.searchsorted(words.row, [row, row + 1])
            for template, place in self.places[int(grams[hit])]:
                notice, start = self.words[template], int(at[hit]) - place
                if (template, start) in tried:
                    continue
                tried.add((template, start))
                begin = max(start - BAND, low)
                n, first, last = align(notice, words.hash[begin : min(start + len(notice) + BAND, high)], start - begin)
                inside = words.hash[begin + first : begin + last + 1]
                if n >= COVERAGE * len(notice) and np.isin(self.numbers[template], inside).all():
                    found.add((len(notice) + len(inside) - 3 * n, -n, int(row), begin + first, begin + last, template))
        taken: dict[int, list[tuple[int, int]]] = {}
        for _, n, row, first, last, template in sorted(found):
            if all(last < a or first > b for a, b in taken.setdefault(row, [])):
                taken[row].append((first, last))
                yield row, template, -n / len(self.words[template]), int(words.start[first]), int(words.end[last])


def find_licenses(text: Column) -> Column:
    """License notices in a text: an array of ``license``, ``coverage``, ``start`` and ``end`` (code points, end exclusive).

    A notice counts if at least 0.8 of its words stand in the text in order, with
    few others between, and all its version numbers. Of overlapping notices the one
    with the most matched words wins, less those that only the notice or the text has. Null and empty texts have none.
    """
    names = [name for name, _ in NOTICES]

    @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        index, found = Index(), [[] for _ in range(len(texts))]
        for words in split_words(texts, APART):
            for row, template, share, start, end in index.notices(words):
                raw = texts[row].as_py().encode()
                first = len(raw[:start].decode())
                found[row].append({"license": names[template], "coverage": share, "start": first, "end": first + len(raw[start:end].decode())})
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([sorted(f, key=lambda x: x["start"]) for f in found], pa.list_(kind))

    return scan(text)
