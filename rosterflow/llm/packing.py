"""Packing token sequences of fixed length by column generation for the cutting-stock problem."""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from rosterflow.llm.common import in_task, materialize, number_rows

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Words whose ids a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
#: The linear program may end this close to its optimum, as a share of the sequences.
GAP = 0.001


class WordIds(dict):
    """Ids (little-endian 32-bit bytes) by word, for vocabularies that split words at white space and drop it.

    Words come as UTF-8 with A-Z in lower case. Plain words go straight to the
    merge model; everything else takes the tokenizer's whole path.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Byte-level vocabularies write a byte as itself if it is printable, else as the next free character from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = iter(range(256, 512))
        self.letters = [chr(b if b in printable else next(other)) for b in range(256)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self._ids(word)
        return ids

    def _ids(self, word: bytes) -> bytes:
        head = word.rstrip(PUNCTUATION)
        text = word.decode("utf-8", "replace")
        if head != word and head and head.decode("utf-8", "replace")[-1].isalpha():
            return self[head] + self[word[len(head) :]]
        if text.isascii() or max(text) < "ɐ":
            plain = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
            if text.isalpha() and plain.isalpha():
                found = self.tokenizer.model.tokenize("".join([self.letters[b] for b in plain.encode()]))
                return np.array([t.id for t in found], "<u4").tobytes()
        return self.whole(text)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def text(self, text: str) -> bytes:
        if "<|" in text:  # may spell a special token
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").lower().split()))


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Cuts every document's ids, ended by ``end_id``, into pieces of ``length``; the last one is what remains.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and gives the end id alone. Repeated rows each give
    pieces. Returns one row for each piece: ``piece_id``, ``doc_id``, ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens`` and, with ``keep_ids``, ``ids``. The result is a written table.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()
    fields = [StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens")]
    schema = StructType([docs.schema["doc_id"], *fields] + [StructField("ids", ArrayType(IntegerType()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_json)  # held only while the task runs
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows, parts = [], []
                for i, text in enumerate(batch["text"].to_pylist()):
                    ids = words.text(text or "") + end
                    for at in range(0, len(ids), 4 * length):
                        part = ids[at : at + 4 * length]
                        rows.append((i, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
                        parts.append(part)
                of, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
                columns = [batch["doc_id"].take(pa.array(of)), *map(pa.array, numbers)]
                if keep_ids:
                    ends = np.concatenate([[0], np.cumsum(numbers[1])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    return materialize(pieces.select(F.monotonically_increasing_id().alias("piece_id"), "*"))


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within ``room`` with the greatest total value: its value and counts."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        fit = np.searchsorted(sizes, w, side="right")
        best[w] = best[w - 1]
        if fit:
            total = best[w - sizes[:fit]] + values[:fit]
            k = int(total.argmax())
            if total[k] > best[w]:
                best[w], last[w] = total[k], k
    counts, w = np.zeros(len(sizes)), room
    while w > 0:
        if last[w] < 0:
            w -= 1
        else:
            counts[last[w]] += 1
            w -= sizes[last[w]]
    return best[room], counts


def patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which multiset of sizes so that each size is used exactly ``demand`` times.

    Column generation: a simplex over patterns. The first ones hold the largest
    size left and what fills the rest best, each used until a size runs out. Then
    the dual prices of the sizes go to ``best_pattern``, whose pattern enters
    while it is worth more than the one sequence it costs. The solution is rounded
    down, and the few pieces left over fill sequences one by one, each as full as it can be.
    """
    basis, rest = np.zeros((len(sizes), len(sizes))), demand.astype(float)
    open_ = np.arange(len(sizes))
    while len(open_):
        column = np.zeros(len(sizes))
        column[open_] = best_pattern(sizes[open_].astype(float), sizes[open_], room - sizes[open_[-1]])[1]
        column[open_[-1]] += 1
        used = open_[column[open_] > 0]
        out = used[int((rest[used] / column[used]).argmin())]
        rest -= column * (rest[out] / column[out])
        basis[:, out] = column
        open_ = open_[open_ != out]
    inverse = np.linalg.inv(basis)
    for step in range(4 * len(sizes)):  # a stop before the optimum costs padding, never pieces
        if (inverse @ demand).sum() * room <= (1 + GAP) * (sizes @ demand):
            break
        worth, column = best_pattern(inverse.sum(axis=0), sizes, room)
        if worth <= 1 + GAP:  # no solution needs fewer sequences than this one over ``worth``
            break
        use, change = inverse @ demand, inverse @ column
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        if step % 100 == 99:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
    left, plan = demand.astype(np.int64), []
    for times, column in zip(np.linalg.solve(basis, demand), basis.T.astype(np.int64)):
        used = column > 0
        times = min(int(times + 1e-6), int((left[used] // column[used]).min()))
        if times > 0:
            plan.append((times, column))
            left = left - times * column
    while left.any():
        column, free = np.zeros(len(sizes), np.int64), room
        k = int(np.flatnonzero(left)[-1])  # the largest first, then what fills the rest best
        column[k], free = 1, room - sizes[k]
        reach = np.full(free + 1, -1)  # the size that first reached each fill
        reach[0] = len(sizes)
        for k in np.flatnonzero(left - column)[::-1]:
            for _ in range(min(left[k] - column[k], free // sizes[k])):
                new = np.flatnonzero((reach[: free + 1 - sizes[k]] >= 0) & (reach[sizes[k] :] < 0)) + sizes[k]
                reach[new] = k
                if not len(new):
                    break
            if reach[free] >= 0:
                break
        at = int(np.flatnonzero(reach >= 0)[-1])
        while at > 0:
            if column[reach[at]] >= left[reach[at]]:
                break
            column[reach[at]] += 1
            at -= sizes[reach[at]]
        plan.append((1, column))
        left = left - column
    return plan


def pack(pieces: DataFrame, length: int = 2048, classes: int = 256) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces so that sequences of at most ``length`` get little padding.

    ``pieces`` needs a unique ``piece_id`` and ``length`` (1 to ``length``),
    and is best a written table. Lengths are rounded up to ``classes`` sizes; only
    their histogram leaves the tasks that hold the pieces. Pieces are ranked by size, and runs of
    ranks go to the patterns that ask for that size. Offsets are gapless from 0.
    """
    step = -(-length // classes)
    size = F.ceil(F.col("length") / step).cast("int")
    ranked = number_rows(pieces.select("piece_id", "length", size.alias("size")), [F.col("size"), F.col("piece_id")])
    histogram = ranked.groupBy("size").count().orderBy("size").toPandas()
    sizes, demand = histogram["size"].to_numpy(np.int64), histogram["count"].to_numpy(np.float64)
    firsts, each, sequence = [], [], []
    if len(sizes):
        place, number = np.concatenate([[0], np.cumsum(demand)[:-1]]).astype(np.int64), 0
        for times, column in in_task(pieces.sparkSession, patterns, sizes, demand, length // step):
            for k in np.flatnonzero(column):
                firsts.append(place[k])
                each.append(column[k])
                sequence.append(number)
                place[k] += times * column[k]
            number += times
    order = np.argsort(firsts)
    firsts, each, sequence = (np.array(x, np.int64)[order] for x in (firsts, each, sequence))

    @F.pandas_udf("long")
    def sequence_of(rank: pd.Series) -> pd.Series:
        run = np.searchsorted(firsts, rank.to_numpy(), side="right") - 1
        return pd.Series(sequence[run] + (rank.to_numpy() - firsts[run]) // each[run])

    before = Window.partitionBy("sequence_id").orderBy("piece_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.select("piece_id", "length", sequence_of("row_index").alias("sequence_id")).select(
        "piece_id", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    )
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return pieces.select(*kept).join(placed, "piece_id")
