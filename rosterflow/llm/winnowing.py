"""Document fingerprints by winnowing, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of a packed entry that hold the position, counted down so that later positions are smaller.
POSITION_BITS = 31
POSITION_MASK = (1 << POSITION_BITS) - 1
#: The sign bit marks entries that only short texts have.
ONLY_SHORT = -(1 << 63)
#: Texts of fewer words have denser fingerprints; 20 words in a row of a longer one, less than half, always hold an entry of ``winnow``.
FEW_WORDS = 48


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def winnow(text: Column, gram: int = 5, window: int = 16) -> Column:
    """The fingerprint of a text as an array of packed longs, in order of position.

    Every ``gram`` consecutive words (split at white space, lower case) have a
    hash; of each ``window`` consecutive hashes the smallest is kept, the
    rightmost of equal ones. So two texts that share ``gram + window - 1`` words
    in a row share an entry's hash. A shorter text has one entry, as has an
    empty text; null counts as empty. ``entries`` unpacks the result.
    """

    return _let(_words(text), lambda h: _winnowed(h, gram, window))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text of any length, packed as by ``winnow``.

    A text of 48 words or more has the entries of ``winnow``. A shorter one has
    them too, and then, marked, those of a window of 4 and all its 2-word
    shingles. ``likeness`` leaves marked entries out where one text has none.
    """
    finer = lambda h: F.concat(_winnowed(h, 5, 4), _winnowed(h, 2, 1))
    marked = lambda f: F.transform(f, lambda v: v.bitwiseOR(F.lit(ONLY_SHORT)))
    short = lambda h: _let(_winnowed(h, 5, 16), lambda coarse: F.concat(coarse, marked(F.array_except(finer(h), coarse))))
    return _let(_words(text), lambda h: F.when(F.size(h) < FEW_WORDS, short(h)).otherwise(_winnowed(h, 5, 16)))


def _words(text: Column) -> Column:
    """Hashes of a text's words."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: F.xxhash64(w))


def _winnowed(hashes: Column, gram: int, window: int) -> Column:
    """``winnow`` of the hashes of words."""

    def grams(words: Column) -> Column:
        packed = F.transform(
            words,
            lambda h, i: F.shiftleft(
                F.xxhash64(h, *[F.get(words, i + F.lit(j)) for j in range(1, gram)]).bitwiseAND(F.lit(0xFFFFFFFF)), POSITION_BITS
            ).bitwiseOR(F.lit(POSITION_MASK) - i.cast("long")),
        )
        return F.slice(packed, F.lit(1), F.greatest(F.size(words) - F.lit(gram - 1), F.lit(1)))

    def minima(hashes: Column, width: int) -> Column:
        """The least of each ``width`` entries, from the least of each half."""
        if width == 1:
            return hashes
        half = (width + 1) // 2
        return _let(
            minima(hashes, half),
            lambda m: F.zip_with(m, F.slice(m, F.lit(width - half + 1), F.size(m)), lambda a, b: F.least(a, b)),
        )

    def kept(hashes: Column) -> Column:
        full = F.greatest(F.size(hashes) - F.lit(window - 1), F.lit(1))
        return F.array_distinct(F.slice(minima(hashes, window), F.lit(1), full))

    return _let(grams(hashes), kept)


def _hash(entry: Column) -> Column:
    return F.shiftright(entry, POSITION_BITS).bitwiseAND(F.lit(0xFFFFFFFF))


def entries(fingerprint: Column) -> Column:
    """The packed fingerprint as an array of structs: ``hash`` (32 bits) and ``position`` (first word, from 0)."""
    return F.transform(
        fingerprint,
        lambda v: F.struct(
            _hash(v).alias("hash"),
            (F.lit(POSITION_MASK) - v.bitwiseAND(F.lit(POSITION_MASK))).cast("int").alias("position"),
        ),
    )


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as ``hash:position`` items joined by commas."""
    return F.array_join(F.transform(entries(fingerprint), lambda e: F.concat_ws(":", F.hex(e["hash"]), e["position"])), ",")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes (0 to 1).

    Entries that only short texts have count if both texts are short.
    """
    short = lambda f: F.exists(f, lambda v: v < 0)
    hashes = lambda f, both: F.transform(F.filter(f, lambda v: both | (v >= 0)), _hash)
    shared = lambda x, y: F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y))
    return _let(short(a) & short(b), lambda both: _let(hashes(a, both), lambda x: _let(hashes(b, both), lambda y: shared(x, y))))
