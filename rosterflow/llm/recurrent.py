"""Log-probabilities of whole documents by a gated recurrent network over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.common import materialize
from rosterflow.llm.words import split_words

#: Stands for the end of a text among the hashes of words.
END = np.uint64(1)
#: The network tells CLASSES * MEMBERS words apart; all others are one more class, divided by their counts.
CLASSES = 64
MEMBERS = 64
OTHER = CLASSES * MEMBERS
STATE = 16
#: Words whose counts every task holds; counts of rarer ones are joined.
COMMON = 1 << 17
#: Steps through which errors are passed back.
STEPS = 32
LANES = 128


@dataclass
class Vocabulary:
    """Counts of all words: ``counts`` (``word``, ``n``), their sum and number, and the most frequent ones as arrays sorted by hash."""

    counts: DataFrame
    tokens: int
    distinct: int
    hashes: np.ndarray
    times: np.ndarray
    ids: np.ndarray

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word (0 if it isn't a common one) and its id in the network."""
        if not len(self.hashes):
            return np.zeros(len(stream), np.int64), np.full(len(stream), OTHER)
        at = np.minimum(np.searchsorted(self.hashes, stream), len(self.hashes) - 1)
        known = self.hashes[at] == stream
        return np.where(known, self.times[at], 0), np.where(known, self.ids[at], OTHER)

    def without_table(self) -> Vocabulary:
        """The part that tasks need."""
        return Vocabulary(None, self.tokens, self.distinct, self.hashes, self.times, self.ids)


def token_stream(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts with END after each text, and where each text starts."""
    parts = [(w.row.astype(np.int32), w.hash) for w in split_words(texts)]
    rows = np.concatenate([np.zeros(0, np.int32), *[p[0] for p in parts]])
    sizes = np.bincount(rows, minlength=len(texts)) + 1
    stream = np.full(len(rows) + len(texts), END)
    stream[np.arange(len(rows)) + rows] = np.concatenate([np.zeros(0, np.uint64), *[p[1] for p in parts]])
    return stream, np.cumsum(sizes) - sizes


def count_words(texts: DataFrame) -> Vocabulary:
    """Counts every word, and every text's end, in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = np.unique(token_stream(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])

    counts = materialize(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    hashes, times = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    # Words seen once stand for those never seen, so the network has no own id for them.
    ids = np.where((np.arange(len(times)) < OTHER) & (times > 1), np.arange(len(times)), OTHER)
    order = np.argsort(hashes)
    return Vocabulary(counts, int(tokens), int(distinct), hashes[order], times[order], ids[order])


class GatedNetwork:
    """A gated recurrent unit and a softmax over classes of words, then over the words of the class.

    ``weights`` maps names to arrays, ``squares`` to the sums of their squared gradients (Adagrad).
    """

    def __init__(self, times: np.ndarray, tokens: int):
        """``times``: the counts of the network's words by id; before any training, words have their overall chances."""
        rng = np.random.default_rng(0)
        shape = lambda *s: rng.normal(0, 0.1, s).astype(np.float32)
        n = np.zeros(OTHER, np.float64)
        n[: len(times)] = times
        classes = np.append(n.reshape(CLASSES, MEMBERS).sum(axis=1), tokens - n.sum()) + 1
        self.weights = {
            "enter": shape(OTHER + 1, 3 * STATE),
            "back": shape(STATE, 3 * STATE),
            "classes": shape(STATE, CLASSES + 1) * 0,
            "class_bias": np.log(classes / classes.sum()).astype(np.float32),
            "members": shape(CLASSES, MEMBERS, STATE) * 0,
            "member_bias": np.log(np.maximum(n.reshape(CLASSES, MEMBERS), 1e-6) / classes[:-1, None]).astype(np.float32),
        }
        self.squares = {k: np.full_like(w, 1e-6) for k, w in self.weights.items()}

    def adjust(self, name: str, gradient: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
        squares = self.squares[name][at] + gradient * gradient
        self.squares[name][at] = squares
        self.weights[name][at] -= rate * gradient / np.sqrt(squares)

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after a word's ``given`` weights, and what its gradient needs: both gates, the new content and the old state's share in it."""
        own = state @ self.weights["back"]
        gates = given[:, : 2 * STATE] + own[:, : 2 * STATE]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, use = gates[:, :STATE], gates[:, STATE:]
        content = np.tanh(given[:, 2 * STATE :] + use * own[:, 2 * STATE :])
        return content + keep * (state - content), keep, use, content, own[:, 2 * STATE :]

    def chances(self, states: np.ndarray, words: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probabilities of ``words``; with ``learn``, adjusts the softmax and returns the states' gradients too."""
        w, every, scale = self.weights, np.arange(len(words)), 1 / (LANES * STEPS)
        kind = words // MEMBERS
        error = states @ w["classes"] + w["class_bias"]
        found, back = _log_softmax(error, kind, every, scale * learn), np.zeros_like(states)
        if learn:
            back = error @ w["classes"].T
            self.adjust("classes", states.T @ error)
            self.adjust("class_bias", error.sum(axis=0))
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(edges)):
            rows = order[edges[k] : edges[k + 1]]
            error = states[rows] @ w["members"][k].T + w["member_bias"][k]
            found[rows] += _log_softmax(error, words[rows] % MEMBERS, every[: len(rows)], scale * learn)
            if learn:
                back[rows] += error @ w["members"][k]
                self.adjust("members", error.T @ states[rows], k)
                self.adjust("member_bias", error.sum(axis=0), k)
        return found, back

    def read(self, ids: np.ndarray, starts: np.ndarray, end: int, lanes: int = LANES, learn: bool = False) -> np.ndarray:
        """The log-probability of every token of a stream of whole texts; with ``learn``, trains on them.

        The stream is cut into lanes that are read side by side, STEPS words at a time;
        only training cuts within texts. A lane's state is carried from one window to the next and
        cleared where a text starts (its first word follows ``end``).
        """
        found = np.zeros(len(ids), np.float32)
        first = np.unique(np.arange(lanes) * len(ids) // lanes)
        if not learn:
            first = np.unique(starts[np.searchsorted(starts, first, side="right") - 1])
        size = np.diff(np.append(first, len(ids)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        fresh = np.zeros(len(ids), bool)
        fresh[starts] = True
        before = np.where(fresh, end, np.roll(ids, 1))
        state = np.zeros((len(first), STATE), np.float32)
        for at in range(0, int(size[0]) if len(size) else 0, STEPS):
            active = int(np.searchsorted(-size, -at))
            place = first[:active, None] + np.arange(at, at + STEPS)
            inside = (np.arange(at, at + STEPS) < size[:active, None]).T
            place = np.minimum(place, len(ids) - 1).T
            state, kept, given, new = state[:active], [], self.weights["enter"][before[place]], fresh[place]
            for t in range(STEPS):
                old = np.where(new[t][:, None], np.float32(0), state)
                state, *rest = self.step(given[t], old)
                kept.append((old, *rest, state) if learn else (state,))
            states = np.stack([k[-1] for k in kept])
            found[place[inside]], back = self.chances(states[inside], ids[place[inside]], learn)
            if learn:
                errors = np.zeros_like(states)
                errors[inside] = back
                self._pass_back(errors, kept, before[place], new)
        return found

    def _pass_back(self, errors: np.ndarray, kept: list[tuple], words: np.ndarray, fresh: np.ndarray) -> None:
        """Adjusts the unit by the gradients of one window's states."""
        back, later = self.weights["back"], np.zeros_like(errors[0])
        given, own = np.empty((2, *errors.shape[:2], 3 * STATE), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            old, keep, use, content, shared, _ = kept[t]
            error = errors[t] + later
            new = error * (1 - keep) * (1 - content * content)
            given[t] = np.concatenate([error * (old - content) * keep * (1 - keep), new * shared * use * (1 - use), new], axis=1)
            own[t] = given[t]
            own[t, :, 2 * STATE :] *= use
            later = (error * keep + own[t] @ back.T) * ~fresh[t][:, None]
        olds = np.stack([k[0] for k in kept]).reshape(-1, STATE)
        self.adjust("back", olds.T @ own.reshape(-1, 3 * STATE))
        order = np.argsort(words.ravel(), kind="stable")
        used, edges = np.unique(words.ravel()[order], return_index=True)
        self.adjust("enter", np.add.reduceat(given.reshape(-1, 3 * STATE)[order], edges), used)


def _log_softmax(z: np.ndarray, target: np.ndarray, every: np.ndarray, scale: float) -> np.ndarray:
    """The targets' log-probabilities; with a ``scale``, leaves the gradient of their negative sum, times it, in ``z``."""
    np.minimum(z, 60, out=z)  # far above any useful weight, and its exponential fits 32 bits
    chosen = z[every, target]
    np.exp(z, out=z)
    total = z @ np.ones(z.shape[1], np.float32)
    if scale:
        z *= (scale / total)[:, None]
        z[every, target] -= scale
    return chosen - np.log(total)


def _merged(a: tuple[int, dict], b: tuple[int, dict]) -> tuple[int, dict]:
    """The mean of two sets of arrays, weighted by the tokens they were trained on."""
    total = a[0] + b[0]
    share = np.float32(b[0] / max(total, 1))
    return total, {k: v + share * (b[1][k] - v) for k, v in a[1].items()}


def fit(texts: DataFrame, rounds: int = 4) -> tuple[Vocabulary, GatedNetwork]:
    """Counts all words of ``texts`` (column ``text``; null is empty) and trains a network on all of them.

    Each round deals with its own share of the texts: every task trains a copy of
    the network on the texts of its partition, and the copies are averaged in a tree. An
    empty table gives a network that knows no word.
    """
    vocabulary = count_words(texts)
    own = vocabulary.ids < OTHER
    times = np.zeros(OTHER)
    times[vocabulary.ids[own]] = vocabulary.times[own]
    network, words = GatedNetwork(times, vocabulary.tokens), vocabulary.without_table()

    for part in range(rounds):

        def train(rows, network=network):
            trained = 0
            while texts := [r.text or "" for _, r in zip(range(2000), rows)]:
                stream, starts = token_stream(pa.array(texts, pa.string()))
                network.read(words.find(stream)[1], starts, int(words.find(np.array([END]))[1][0]), learn=True)
                trained += len(stream)
            if trained:
                yield trained, {"w." + k: v for k, v in network.weights.items()} | {"s." + k: v for k, v in network.squares.items()}

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part).select("text")
        total, arrays = share.rdd.mapPartitions(train).treeAggregate((0, None), _add, _add)
        if total:
            network.weights = {k[2:]: v for k, v in arrays.items() if k.startswith("w.")}
            network.squares = {k[2:]: v for k, v in arrays.items() if k.startswith("s.")}
    return vocabulary, network


def _add(a: tuple[int, dict | None], b: tuple[int, dict | None]) -> tuple[int, dict | None]:
    return b if not a[0] else a if not b[0] else _merged(a, b)


def score(docs: DataFrame, vocabulary: Vocabulary, network: GatedNetwork) -> DataFrame:
    """Log10-probabilities of every document (``doc_id``, ``text``; null is an empty text) and its end.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that
    were counted), ``base_score`` (each token by its count alone, plus one) and
    ``score`` (by the network). A word that the network has no id for gets the
    chance of all such words, divided by their counts plus one. Rows that share an id are scored
    one by one. Counts of rare words are joined, once for each word of a document.
    """
    words = vocabulary.without_table()
    own = words.ids < OTHER
    rest = words.tokens - int(words.times[own].sum())
    all_words, other_words = (float(np.log10(n)) for n in (words.tokens + words.distinct + 1, rest + words.distinct - int(own.sum()) + 1))
    end = int(words.find(np.array([END]))[1][0])

    def some(texts: pa.Array) -> dict[str, pa.Array]:
        stream, starts = token_stream(texts)
        times, ids = words.find(stream)
        sizes = np.diff(np.append(starts, len(stream)))
        plain = np.log10(times + 1.0)
        chance = network.read(ids, starts, end, lanes=2 * LANES) / np.log(10) + np.where(ids == OTHER, plain - other_words, 0)
        add = lambda x: np.add.reduceat(x, starts)
        rare = np.flatnonzero(times == 0)
        row = np.repeat(np.arange(len(texts)), sizes)[rare]
        order = np.lexsort((stream[rare], row))
        row, word = row[order], stream[rare][order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))) if len(row) else row
        pairs = pa.StructArray.from_arrays([pa.array(word[new].view(np.int64)), pa.array(np.diff(np.append(new, len(row))))], ["word", "times"])
        offsets = np.searchsorted(row[new], np.arange(len(texts) + 1)).astype(np.int32)
        return {
            "n_tokens": pa.array(sizes), "n_known": pa.array(add((times > 0).astype(np.int64))), "base_score": pa.array(add(plain - all_words)),
            "score": pa.array(add(chance)), "rare": pa.ListArray.from_arrays(pa.array(offsets), pairs),
        }

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double,rare:array<struct<word:long,times:long>>>")
    def read(texts: pa.Array) -> pa.Array:
        parts = [some(texts[i : i + 4000]) for i in range(0, len(texts), 4000)]
        return pa.concat_arrays([pa.StructArray.from_arrays(list(p.values()), list(p)) for p in parts])

    found = docs.select("doc_id", read(F.coalesce("text", F.lit(""))).alias("_found"))
    scored = materialize(found.select("doc_id", "_found.*", F.monotonically_increasing_id().alias("_row")))
    known = scored.select("_row", F.inline("rare")).join(vocabulary.counts, "word").groupBy("_row").agg(
        F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_more")
    )
    more = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return scored.join(known, "_row", "left").select(
        "doc_id", "n_tokens", more("n_known", F.col("_known")), more("base_score", F.col("_more")), more("score", F.col("_more"))
    )
