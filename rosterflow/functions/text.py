"""Text expressions: fallbacks, labels, trimming and escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: the Unicode White_Space
# property plus the four information separators U+001C..U+001F.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_TRIM = rf"^{_WS}+|{_WS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c) -> Column:
    """The value, or null when it is the empty string."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c) -> Column:
    """True when the value is null or ''. White space is content."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def first_present(*cols) -> Column:
    """First argument that is neither null nor ''; white space counts as present."""
    return F.coalesce(*[nz(c) for c in cols])


def unicode_trim(c) -> Column:
    """Removes leading and trailing Unicode white space (Spark's trim strips only spaces)."""
    return F.regexp_replace(_col(c), _TRIM, "")


def search_term(c) -> Column:
    """A typed search term as compared: lower-cased and trimmed of Unicode white space."""
    return unicode_trim(F.lower(_col(c)))


def escape_html(c) -> Column:
    """Escapes & < > " ' for HTML, ampersand first; null becomes ''."""
    out = F.coalesce(_col(c), F.lit(""))
    # The five characters and their entities, in the order they are replaced.
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def display_name(full_name="full_name", identifier_value="identifier_value") -> Column:
    """Full name, else the identifier."""
    return first_present(full_name, identifier_value)


def area_label(area="area") -> Column:
    """Area, else '-'."""
    return F.coalesce(nz(area), F.lit("-"))


def contact_label(email="email", dni="dni") -> Column:
    """Non-blank email and identity number joined by ' • ', else '-'."""
    joined = F.concat_ws(" • ", nz(email), nz(dni))
    return F.when(joined == "", F.lit("-")).otherwise(joined)


def placeholder_email(identifier) -> Column:
    """Stand-in email built from an identifier, unsanitized."""
    return F.concat(_col(identifier), F.lit("@temp.com"))


def initials(full_name="full_name") -> Column:
    """First letters of the space-separated words, upper-cased, at most two."""
    pieces = F.split(_col(full_name), " ", -1)
    firsts = F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.substring(p, 1, 1))
    return F.substring(F.upper(F.array_join(firsts, "")), 1, 2)


def first_name(full_name="full_name") -> Column:
    """Text before the first space, or the whole name."""
    return F.substring_index(_col(full_name), " ", 1)


def count_label(n, noun: str = "event") -> Column:
    """'1 event', otherwise 'N events'."""
    n = _col(n)
    return F.when(n == 1, F.lit(f"1 {noun}")).otherwise(F.concat(n.cast("string"), F.lit(f" {noun}s")))
