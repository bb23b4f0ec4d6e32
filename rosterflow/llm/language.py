"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.common import in_task, sample_rows

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16


@dataclass
class ByteNetwork:
    """Filters over one-hot bytes (``filters[k][j]``: byte x filter at offset j), largest answer of each, softmax."""

    languages: list[str]
    filters: list[list[np.ndarray]]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest answer of every filter in every window, and where it is."""
        tops, places = [], []
        for tables in self.filters:
            span = windows.shape[1] - len(tables) + 1
            answer = tables[0][windows[:, :span]]
            for j, table in enumerate(tables[1:], 1):
                answer += table[windows[:, j : j + span]]
            places.append(answer.argmax(axis=1))
            tops.append(np.take_along_axis(answer, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(tops, axis=1), np.concatenate(places, axis=1)

    def top(self, windows: np.ndarray) -> np.ndarray:
        tops = []
        for tables in self.filters:
            span = windows.shape[1] - len(tables) + 1
            answer = tables[0][windows[:, :span]]
            for j, table in enumerate(tables[1:], 1):
                answer += table[windows[:, j : j + span]]
            tops.append(answer.max(axis=1))
        return np.concatenate(tops, axis=1)

    def chances(self, top: np.ndarray) -> np.ndarray:
        z = np.maximum(top, 0) @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW bytes, the last one filled up with zeros."""
    rows = np.zeros(max(-(-len(text) // WINDOW), 1) * WINDOW, np.uint8)
    rows[: len(text)] = np.frombuffer(text, np.uint8)
    return rows.reshape(-1, WINDOW)


def train(texts: list[str], labels: list[str], steps: int = 1500, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Fits the network with Adam on random windows of labelled texts, short ones included."""
    rng = np.random.default_rng(0)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    raw = [t.encode("utf-8", "replace") for t in texts]
    shape = lambda *s: rng.normal(0, 0.1, s).astype(np.float32)
    net = ByteNetwork(languages, [[shape(256, FILTERS) for _ in range(k)] for k in WIDTHS], shape(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32))
    params = [t for tables in net.filters for t in tables] + [net.weights, net.bias]
    mean, spread = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        of = np.array([rng.choice(by_language[k]) for k in rng.integers(0, len(languages), batch)])
        x = np.zeros((batch, WINDOW), np.uint8)
        for i, k in enumerate(of):
            size = int(rng.choice([20, 60, WINDOW, WINDOW]))
            at = int(rng.integers(0, max(len(raw[k]) - size, 0) + 1))
            part = np.frombuffer(raw[k][at : at + size], np.uint8)
            x[i, : len(part)] = part
        top, place = net.pooled(x)
        error = net.chances(top)
        error[np.arange(batch), target[of]] -= 1
        error /= batch
        back = (error @ net.weights.T) * (top > 0)
        grads, first = [], 0
        for tables in net.filters:
            own = slice(first, first + FILTERS)
            for j in range(len(tables)):
                g = np.zeros((256, FILTERS), np.float32)
                np.add.at(g, (x[np.arange(batch)[:, None], place[:, own] + j], np.arange(FILTERS)[None]), back[:, own])
                grads.append(g)
            first += FILTERS
        grads += [np.maximum(top, 0).T @ error, error.sum(axis=0)]
        for p, g, m, v in zip(params, grads, mean, spread):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, rows: int = 4000) -> ByteNetwork | None:
    """A network from about ``rows`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``); rows with a null or no letter are left out.

    None if no row is left to learn from.
    """
    known = labelled.where("lang is not null and text is not null")
    sample = [r for r in sample_rows(known, "doc_id", rows).select("text", "lang").toLocalIterator() if any(map(str.isalpha, r.text))]
    if not sample:
        return None
    return in_task(labelled.sparkSession, train, [r.text for r in sample], [r.lang for r in sample])


def predict(text: Column, net: ByteNetwork | None) -> Column:
    """The language of a text and its score (0 to 1), as a struct of ``lang`` and ``score``.

    Whole texts are read in windows of fixed length; the windows' chances are
    averaged by their bytes. A text that is null or has no letter gets ``und`` and
    0, as does every text without a network.
    """
    if net is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))

    def some(part: list[str | None]) -> tuple[list[str], list[float]]:
        texts = [t if t and any(map(str.isalpha, t)) else None for t in part]
        parts = [windows_of((t or "").encode("utf-8", "replace")) for t in texts]
        windows = np.concatenate(parts)
        top = np.concatenate([net.top(windows[i : i + 128]) for i in range(0, len(windows), 128)])
        size = np.maximum((windows != 0).sum(axis=1), 1)
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
        mean = np.add.reduceat(net.chances(top) * size[:, None], starts) / np.add.reduceat(size, starts)[:, None]
        return (
            ["und" if t is None else net.languages[k] for t, k in zip(texts, mean.argmax(axis=1))],
            [0.0 if t is None else min(float(c), 1.0) for t, c in zip(texts, mean.max(axis=1))],
        )

    @F.arrow_udf("struct<lang:string,score:double>")
    def network(texts: pa.Array) -> pa.Array:
        found = [some(texts[i : i + 500].to_pylist()) for i in range(0, len(texts), 500)]
        lang, score = ([x for f in found for x in f[k]] for k in (0, 1))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    # Not to be copied into filters on its result, which would run the network twice.
    return network.asNondeterministic()(text)
