"""Near-duplicate documents: SimHash fingerprints linked by covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rosterflow.llm.common import materialize
from rosterflow.operators.components import connected_components

SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Fingerprints of a bucket compared in one go; larger buckets are compared part by part.
PART = 4096


def simhash(text: str, gram: int) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is in over half the hashes of its word shingles."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(gram)))) if len(words) > gram else iter([b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 16384):
        block = hashes[first : first + 16384].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, gram: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row; a null text counts as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            bits = np.fromiter((simhash(t or "", gram) for t in b["text"].to_pylist()), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(of, StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())]))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits are all outside one of them.

    Bit i has a non-zero vector of ``radius + 1`` bits, and there is one mask for
    each such vector v: the bits whose vectors have an odd overlap with v. The
    vectors of ``radius`` bits can't span the space, so some v is even with all of them.
    """
    vectors = range(1, 1 << (radius + 1))
    of = [vectors[i % len(vectors)] for i in range(64)]
    return [sum(1 << i for i in range(64) if (of[i] & v).bit_count() % 2) for v in vectors]


def forest(bits: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints at most ``radius`` bits apart that join all which such links join, without a cycle."""
    links = []
    while len(bits) > 1:
        front, bits = bits[:1], bits[1:]
        while len(front) and len(bits):
            near = np.bitwise_count(front[:256, None] ^ bits) <= radius
            hit = near.any(axis=0)
            links.append((front[near[:, hit].argmax(axis=0)], bits[hit]))
            front, bits = np.concatenate([front[256:], bits[hit]]), bits[~hit]
    return links


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values as all pairs within ``radius`` bits would.

    Fingerprints that agree under a mask share a bucket. Buckets of any size are
    searched whole: a large one is dealt into parts, and every two parts meet in a task.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    buckets = keyed.groupBy("mask", "key").count().where("count > 1").select("mask", "key", F.ceil(F.col("count") / PART).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: F.struct(F.least(i, part).alias("p"), F.greatest(i, part).alias("q")))
    groups = (
        keyed.join(buckets, ["mask", "key"])
        .select("mask", "key", "fingerprint", F.explode(meetings).alias("m"))
        .groupBy("mask", "key", "m")
        .agg(F.collect_list("fingerprint").alias("bits"))
        .select("bits")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ends, values = b["bits"].offsets.to_numpy(), b["bits"].values.to_numpy().view(np.uint64)
            found = [x for s, e in zip(ends[:-1], ends[1:]) for x in forest(values[s:e], radius)]
            pair = [np.concatenate([np.zeros(0, np.uint64), *(x[i] for x in found)]).view(np.int64) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(p) for p in pair], names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, gram: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; a component's id is its smallest ``doc_id``. Texts without words, null
    among them, have fingerprint 0. Repeated rows stay repeated; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, gram))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links_within(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
