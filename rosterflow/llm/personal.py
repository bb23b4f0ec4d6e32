"""Personal data in texts: fixed patterns, and spans that a semi-Markov conditional random field adds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.common import in_task, sample_rows

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What the field's segments are made of: digits, and signs that stand between the two parts of an address.
TOKEN = re.compile(r"[0-9]+|@|[(\[]at[)\]]")
ADDRESS = re.compile(r" ?[A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)*")
GAP = re.compile(r"[ ().+/-]{1,3}")
#: Most tokens in one segment.
LONGEST = 6
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def small_parts(address: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in address.split("."))


def base_spans(text: str) -> list[Span]:
    """Kind, start and end of every match of the fixed patterns, kind by kind, leftmost first."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:  # an address's local part is what can be one before its @, so each @ is looked at once
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            found.append((0, start, end))
        at = text.find("@", at + 1)
    found += [(1, *m.span()) for m in IP.finditer(text) if small_parts(m[0])]
    found += [(2, *m.span()) for m in CARD.finditer(text) if len(m[0]) > 15 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


def regions(text: str, taken: list[Span]) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens outside the taken spans."""
    run: list[tuple[int, int]] = []
    taken, k = sorted((s, e) for _, s, e in taken), 0
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if not m[0].isdigit():
            while start > 0 and m.start() - start < 64 and (text[start - 1] in LOCAL or start == m.start() and text[start - 1] == " "):
                start -= 1
            after = ADDRESS.match(text, end)
            start, end = start + (text[start] == " "), after.end() if after else end
        if run and start < run[-1][1]:
            continue
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        free = k == len(taken) or taken[k][0] >= end
        if run and not (free and GAP.fullmatch(text, run[-1][1], start)):
            yield run
            run = []
        if free:
            run.append((start, end))
    if run:
        yield run


def features(text: str, start: int, end: int) -> list[str]:
    """What the whole segment looks like, from both its ends."""
    span, digits = text[start:end], digits_of(text[start:end])
    parts = re.findall("[0-9]+", span)
    before, after = text[max(start - 2, 0) : start], text[end : end + 2]
    seen = ["any", f"digits {min(len(digits), 20)}", "groups " + " ".join(str(min(len(p), 20)) for p in parts[:8]), "marks " + "".join(sorted(set(re.sub("[0-9A-Za-z]", "", span))))]
    seen.append(f"borders {before[-1:].isalnum()} {after[:1].isalnum()}")
    seen.append(f"more {bool(re.search('[0-9][^a-z]?$', before))} {bool(re.match('[^a-z]?[0-9]', after))}")
    if len(parts) == 4 and span.count(".") == 3:
        seen.append(f"small {small_parts('.'.join(parts))}")
    if 13 <= len(digits) <= 19:
        seen.append(f"luhn {luhn(digits)}")
    if re.search(r"@|[(\[]at[)\]]", span):
        seen.append(f"address {bool(re.search(r'[A-Za-z0-9] ?(@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(\.| ?[(\[]dot)', span))}")
    return seen


def widen(text: str, start: int, end: int) -> tuple[int, int]:
    """A segment with the opening sign before its first digits."""
    while start and text[start - 1] in "+(" and text[start:end][:1].isdigit():
        start -= 1
    return start, end


Model = dict[tuple[int, str], float]


def segments(text: str, run: list[tuple[int, int]], model: Model) -> Iterator[tuple[int, int, int, float, list[str]]]:
    """Every segment of a run with every kind: first token, token after it, kind, score, features."""
    for i in range(len(run)):
        for j in range(i + 1, min(i + LONGEST, len(run)) + 1):
            seen = features(text, *widen(text, run[i][0], run[j - 1][1]))
            for kind in range(len(KINDS)):
                yield i, j, kind, sum(model.get((kind, f), 0.0) for f in seen), seen


def decode(text: str, run: list[tuple[int, int]], model: Model) -> list[Span]:
    """The best division of a run into segments with kinds and tokens outside of any."""
    best: list[tuple[float, tuple | None]] = [(0.0, None)] + [(-np.inf, None)] * len(run)
    by_end: dict[int, list] = {}
    for i, j, kind, score, _ in segments(text, run, model):
        by_end.setdefault(j, []).append((i, kind, score))
    for j in range(1, len(run) + 1):
        best[j] = (best[j - 1][0], None)
        for i, kind, score in by_end[j]:
            if best[i][0] + score > best[j][0]:
                best[j] = (best[i][0] + score, (i, kind))
    found, j = [], len(run)
    while j:
        if (step := best[j][1]) is None:
            j -= 1
        else:
            found.append((step[1], *widen(text, run[step[0]][0], run[j - 1][1])))
            j = step[0]
    return found[::-1]


def train(snippets: list[str], rounds: int = 12, rate: float = 0.3) -> Model:
    """Fits the field by the likelihood of the fixed patterns' spans.

    Each snippet also comes in the ways people write the same data: phone
    numbers without the country code, addresses with the @ spelled out.
    """
    examples = []
    for text in snippets:
        spans = base_spans(text)
        examples.append((text, spans))
        for kind, start, end in spans:
            old = text[start:end]
            new = re.sub(r"^\+[0-9]+[ .-]?", "", old) if kind == 3 else old.replace("@", " (at) ") if kind == 0 else old
            if new != old and len(digits_of(new)) >= 7 * (kind == 3):
                examples.append((text[:start] + new + text[end:], [(kind, start, start + len(new))]))
    model: Model = {(k, "any"): -2.0 for k in range(len(KINDS))}
    lattices = []
    for text, gold in examples:
        for run in regions(text, []):
            wanted = {(s, e): k for k, s, e in reversed(gold)}
            options = [(i, j, k, seen, wanted.get(widen(text, run[i][0], run[j - 1][1])) == k) for i, j, k, _, seen in segments(text, run[:40], model)]
            lattices.append((len(run[:40]), options))
    for step in range(rounds):
        for n, options in lattices:
            scores = [sum(model.get((k, f), 0.0) for f in seen) for _, _, k, seen, _ in options]
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0.0
            order = sorted(range(len(options)), key=lambda o: options[o][1])
            at = 0
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1]
                while at < len(order) and options[order[at]][1] == j:
                    ahead[j] = np.logaddexp(ahead[j], ahead[options[order[at]][0]] + scores[order[at]])
                    at += 1
            order.sort(key=lambda o: -options[o][0])
            at = 0
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1]
                while at < len(order) and options[order[at]][0] == i:
                    behind[i] = np.logaddexp(behind[i], behind[options[order[at]][1]] + scores[order[at]])
                    at += 1
            for (i, j, k, seen, right), score in zip(options, scores):
                change = rate / (1 + step) * (right - np.exp(ahead[i] + score + behind[j] - ahead[n]))
                if abs(change) > 1e-4:
                    for f in seen:
                        model[k, f] = model.get((k, f), 0.0) + change
    return model


def fit(docs: DataFrame, rows: int = 5000, snippets: int = 3000) -> Model:
    """A field from about ``rows`` documents: at most ``snippets`` stretches around digits and address signs."""

    @F.pandas_udf("array<string>")
    def around(texts: pd.Series) -> pd.Series:
        return pd.Series([[t[max(run[0][0] - 3, 0) : run[-1][1] + 3] for run in regions(t, [])] for t in texts.fillna("")])

    found = sample_rows(docs, "doc_id", rows).select(F.explode(around("text")).alias("s")).where("length(s) < 300").distinct()
    return in_task(docs.sparkSession, train, [r.s for r in found.orderBy(F.xxhash64("s")).limit(snippets).collect()])


def all_spans(text: str, model: Model) -> list[tuple[int, int, int, bool]]:
    """Spans of the fixed patterns, and those that the field adds outside of them, kind by kind."""
    base = base_spans(text)
    added = [s for run in regions(text, base) for s in decode(text, run, model)]
    free = [s for s in added if all(s[2] <= b or s[1] >= e for _, b, e in base)]
    return sorted([(*s, True) for s in base] + [(*s, False) for s in free])


def find_spans(text: Column, model: Model) -> Column:
    """All spans of a text as structs of ``kind``, ``start``, ``end`` (code points) and ``base``; none for null."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in all_spans(t or "", model)] for t in texts])

    return spans(text)


def redact(text: Column, model: Model) -> Column:
    """The text with every span replaced by its kind, as in ``<email>``; of overlapping spans the first counts. Null stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            parts, at = [], 0
            for kind, start, end, _ in sorted(all_spans(t, model), key=lambda s: (s[1], -s[2])) if t else []:
                if end > at:
                    parts += [t[at:start], f"<{KINDS[kind]}>"] if start >= at else []
                    at = end
            return t if not parts else "".join(parts) + t[at:]

        return texts.map(one, na_action="ignore")

    return masked(text)
