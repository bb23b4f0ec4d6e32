"""Finding the texts that contain a string without reading every text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# Ends every field of a text; this byte never occurs in UTF-8.
FIELD_END = b"\xff"
PART = 8
# Bytes by which long terms are followed when only asking whether they occur, and how
# many terms with wildcards are then sought one by one before an index is worth its making.
STEP = 4
SOUGHT = 500
# Occurrences of searches that are held at once, about.
HELD = 2_000_000
# What wildcards stand for, within a field: any run of characters, or one.
ANY_RUN, ANY_ONE = rb"[^\xff]*", rb"[^\xff\x80-\xbf][\x80-\xbf]*"


class TextIndex:
    """The sorted 8-byte parts of many texts, one starting at every byte.

    A text is the UTF-8 of its non-null fields, each followed by ``FIELD_END``.
    All searches are looked up together: their first bytes in the sorted parts,
    and the bytes after them at the places found.
    """

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.parts = _parts(b"".join(texts))
        self.places = np.argsort(self.parts)
        self.ordered = self.parts[self.places]
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])[self.places]

    def look_up(self, terms: list[str], keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``keep`` texts with a field that contains each term.

        In a term, '%' and '*' stand for any run of characters and '_' for any one.
        Output: positions of terms, positions of their texts (ascending for a
        term), and how many texts the term matches in all.
        """
        terms = [t.strip("%*") for t in terms]
        wild = np.array([re.search(r"[%*_]", t) is not None for t in terms], bool)
        plain = np.flatnonzero(~wild)
        found = [(np.array([], np.int64),) * 3]
        for term, text, count in self._containing([terms[i].encode("utf-8") for i in plain], keep):
            found.append((plain[term], text, count))
        for i in np.flatnonzero(wild):
            text = self._matching(terms[i])
            kept = text[:keep]
            found.append((np.full(len(kept), i), kept, np.full(len(kept), len(text))))
        return tuple(map(np.concatenate, zip(*found)))

    def _containing(self, wanted: list[bytes], keep: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """As ``look_up``, for strings without wildcards; each lot of the result holds some of them."""
        lengths = np.array([max(1, -(-len(w) // PART)) for w in wanted], np.int64)
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            low, high = (np.frombuffer(b"".join([wanted[i].ljust(n * PART, fill) for i in same]), ">u8").astype(np.uint64).reshape(-1, n)
                         for fill in (b"\0", b"\xff"))
            start = np.searchsorted(self.ordered, low[:, 0])
            held = np.searchsorted(self.ordered, high[:, 0], "right") - start
            for lot in np.split(np.arange(len(same)), np.flatnonzero(np.diff(np.cumsum(held) // HELD)) + 1):
                at, s = _ranges(start[lot], held[lot])
                for k in range(1, n):
                    # The last byte ends a field, so what would go on after it is never found.
                    part = self.parts[np.minimum(self.places[at] + k * PART, len(self.parts) - 1)]
                    fits = (low[lot[s], k] <= part) & (part <= high[lot[s], k])
                    at, s = at[fits], s[fits]
                pairs = np.sort(s * len(self.texts) + self.owners[at])
                pairs = pairs[np.diff(pairs, prepend=-1) != 0]
                first = np.searchsorted(pairs, np.arange(len(lot) + 1) * len(self.texts))
                count = np.diff(first)
                at, s = _ranges(first[:-1], np.minimum(count, keep))
                yield same[lot[s]], pairs[at] - s * len(self.texts), count[s]

    def _matching(self, term: str) -> np.ndarray:
        """Positions of the texts that match a term with wildcards, ascending."""
        piece, pattern = _wildcards(term)
        return np.array([i for _, text, _ in self._containing([piece], len(self.texts)) for i in text if pattern.search(self.texts[i])], np.int64)


def any_contains(texts: list[bytes], terms: list[str]) -> np.ndarray:
    """Whether any text has a field that contains each term, read as ``TextIndex.look_up`` does.

    Terms that begin alike are followed together, so that the work doesn't grow
    with the number of places where terms occur.
    """
    data = b"".join(texts)
    terms = [t.strip("%*") for t in terms]
    wild = np.array([re.search(r"[%*_]", t) is not None for t in terms], bool)
    found = np.zeros(len(terms), bool)
    sought = np.flatnonzero(wild)
    if len(sought) > SOUGHT:
        found[sought[TextIndex(texts).look_up([terms[i] for i in sought], 1)[0]]] = True
    else:
        found[sought] = [_any_matches(data, terms[i]) for i in sought]

    parts = _parts(data)
    wanted = [t.encode("utf-8") for t in terms]
    lengths = np.array([len(w) for w in wanted], np.int64)
    # The terms still followed, and the places where their next bytes may be. A key is the number
    # of the beginning that terms share, and the bytes after it; at first, only the bytes.
    left, begun = np.flatnonzero(~wild), np.uint64(0)
    places, keys, done, step = np.arange(len(parts)), parts, 0, PART
    while len(left):
        low, high = (begun | np.frombuffer(b"".join([wanted[i][done:done + step].ljust(step, fill) for i in left]), f">u{step}").astype(np.uint64)
                     for fill in (b"\0", b"\xff"))
        ordered = np.sort(keys)
        held = np.searchsorted(ordered, low) < np.searchsorted(ordered, high, "right")
        done += step
        longer = lengths[left] > done
        found[left[held & ~longer]] = True
        left, low = left[held & longer], low[held & longer]
        if len(left):
            beginnings, begun = np.unique(low, return_inverse=True)
            number = np.minimum(np.searchsorted(beginnings, keys), len(beginnings) - 1)
            alike = beginnings[number] == keys
            places, step = places[alike] + step, STEP
            begun, number = (n.astype(np.uint64) << np.uint64(8 * STEP) for n in (begun, number[alike]))
            keys = number | (parts[places] >> np.uint64(8 * (PART - STEP)))
    return found


def _any_matches(data: bytes, term: str) -> bool:
    """Whether a term with wildcards matches any field of the joined texts."""
    piece, pattern = _wildcards(term)
    at = data.find(piece)
    while 0 <= at < len(data):
        end = data.index(FIELD_END, at)
        if pattern.search(data, data.rfind(FIELD_END, 0, at) + 1, end):
            return True
        at = data.find(piece, end + 1)
    return False


def _wildcards(term: str) -> tuple[bytes, re.Pattern[bytes]]:
    """The longest piece of a term between its wildcards, and the pattern of the whole term."""
    piece = max(re.split(r"[%*_]", term), key=len).encode("utf-8")
    wild = {"%": ANY_RUN, "*": ANY_RUN, "_": ANY_ONE}
    return piece, re.compile(b"".join(wild.get(c) or re.escape(c.encode("utf-8")) for c in term))


def _parts(data: bytes) -> np.ndarray:
    """The ``PART`` bytes from every byte on, as numbers in the order of the bytes."""
    padded = np.frombuffer(data + bytes(PART), np.uint8)
    parts = np.zeros(len(data), np.uint64)
    for i in range(PART):
        parts = (parts << np.uint64(8)) | padded[i:len(data) + i]
    return parts


def _ranges(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges one after another, and which range each is of."""
    which = np.repeat(np.arange(len(start)), length)
    return np.arange(len(which)) + (start - np.cumsum(length) + length)[which], which
