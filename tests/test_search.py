"""Desk searches against rows written by hand, and over an event of several buckets."""

from datetime import datetime

import pytest

from rosterflow.functions import substrings
from rosterflow.operators import search

NOW = datetime(2025, 1, 1)
NAMES = ["Ana 100%", "José Peña", "a_b", "axb", "back\\slash", "Zoë", None]


@pytest.fixture()
def tables(spark):
    def make(terms, names):
        rows = [(f"r{i:05}", "e", "name", n or "x", n, None, None, False, NOW) for i, n in enumerate(names)]
        return (
            spark.createDataFrame([(f"t{i}", "e", "u", "roster", t) for i, t in enumerate(terms)], "term_id string, event_id string, actor_id string, scope string, term string"),
            spark.createDataFrame(rows, "id string, event_id string, identifier_type string, identifier_value string, full_name string, email string, dni string, is_registered boolean, uploaded_at timestamp"),
            spark.createDataFrame([("e", "o", False)], "id string, organization_id string, is_deleted boolean"),
            spark.createDataFrame([("u", "o", "admin")], "id string, organization_id string, role string"),
        )

    return make


def test_terms_match_as_written(spark, tables):
    terms = ["peña", "a_b", "a*b", "\\", "ZOË", "100%", "nobody"]
    want = {0: {1}, 1: {2, 3}, 2: {2, 3}, 3: {4}, 4: {5}, 5: {0}}
    got = {}
    for r in search.roster_search(*tables(terms, NAMES)).collect():
        got.setdefault(int(r.term_id[1:]), set()).add(int(r.roster_id[1:]))
    assert got == want


def test_a_large_event_is_searched_whole_and_capped(spark, tables):
    rows = 5 * search.BUCKET_ROWS // 2
    args = tables(["guest", "", f"guest {rows - 1}"], [f"guest {i}" for i in range(rows)])
    found = {k: sorted((r.position, r.roster_id) for r in v) for k, v in _by_term(search.roster_search(*args)).items()}
    assert found["t0"] == [(i + 1, f"r{i:05}") for i in range(50)]
    assert found["t1"] == [(i + 1, f"r{i:05}") for i in range(rows)]
    assert found["t2"] == [(1, f"r{rows - 1:05}")]


def _by_term(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.term_id, []).append(r)
    return found


@pytest.fixture()
def looked_up(monkeypatch):
    """Every event's rows are indexed, in several groups."""
    monkeypatch.setattr(search, "COMPARED_PAIRS", 0)
    monkeypatch.setattr(search, "INDEXED_ROWS", 3)
    monkeypatch.setattr(search, "INDEXED_SEARCHES", 4)


TERMS = ["peña", "a_b", "a*b", "\\", "ZOË", "100%", "nobody", "back\\slash", "%", "ana 100% more", ""]
# Which of NAMES each of TERMS finds; a missing name is listed as 'x', which '%' finds too.
FOUND = [{1}, {2, 3}, {2, 3}, {4}, {5}, {0}, set(), {4}, set(range(7)), set(), set(range(7))]


def test_indexed_rows_match_as_compared_ones(spark, tables, looked_up):
    found = _by_term(search.roster_search(*tables(TERMS, NAMES)))
    assert [{int(r.roster_id[1:]) for r in found.get(f"t{i}", [])} for i in range(len(TERMS))] == FOUND
    assert sorted(r.position for r in found["t8"]) == list(range(1, 8))


def test_indexed_rows_are_counted_without_the_cap(spark, tables, looked_up):
    terms, *others = tables(TERMS, NAMES)
    asked = terms.selectExpr("*", "timestamp'2025-01-01 10:00:00' + make_interval(0, 0, 0, 0, int(substr(term_id, 2))) as requested_at")
    load = search.roster_search_load(asked, *others, limit=2).orderBy("hour").collect()
    assert [r.most_matches for r in load] == [len(f) for f in FOUND[:-1]] + [0]
    assert [r.capped for r in load] == [int(len(f) >= 2) for f in FOUND[:-1]] + [0]


def test_searches_without_a_match_are_counted_from_the_index(spark, tables, looked_up):
    [r] = search.search_miss_report(*tables(TERMS, NAMES)).collect()
    assert (r.searches, r.misses, r.blank) == (11, 2, 1)


def test_long_searches_miss_only_where_no_row_goes_on_alike(spark, tables, looked_up):
    # Names made up for the test, which differ only after their first sixteen letters.
    names = [f"maximiliano fernández {i}" for i in range(8)]
    terms = [*names, *[f"{n}0" for n in names], "maximiliano_fern%7", "maximiliano_fern%8"]
    [r] = search.search_miss_report(*tables(terms, names)).collect()
    assert (r.searches, r.misses, r.blank) == (18, 9, 0)


@pytest.mark.parametrize("held", [1, 7, substrings.HELD])
def test_many_searches_are_looked_up_together(monkeypatch, held):
    monkeypatch.setattr(substrings, "HELD", held)
    texts = [["josé peña", "jose.pena@example.org"], ["ana", None], [None, None], ["peña josé", "josé p"], ["ana ana", "x"]]
    index = substrings.TextIndex([b"".join(f.encode() + substrings.FIELD_END for f in fields if f is not None) for fields in texts])
    whole = [f for fields in texts for f in fields if f]
    terms = sorted({f[i:j] for f in whole for i in range(len(f)) for j in range(i + 1, len(f) + 1)} | {"anax", "example.org.", "jose.pena@example.com"})
    want = {t: [i for i, fields in enumerate(texts) if any(t in (f or "") for f in fields)] for t in terms}
    wild = {"jos_ p": [0, 3], "p%s_": [3], "a*a": [0, 1, 4], "%": [0, 1, 3, 4], "ana_x": [], "ana%x": []}
    got = {}
    for term, text, found in zip(*index.look_up(terms + list(wild), 2)):
        got.setdefault((terms + list(wild))[term], []).append((text, found))
    assert got == {t: [(i, len(f)) for i in f[:2]] for t, f in (want | wild).items() if f}
    assert [len(column) for column in substrings.TextIndex([]).look_up(["a", "_"], 1)] == [0, 0, 0]


@pytest.mark.parametrize("sought", [0, substrings.SOUGHT])
def test_terms_occur_where_the_index_finds_them(monkeypatch, sought):
    monkeypatch.setattr(substrings, "SOUGHT", sought)
    # Names made up for the test, which begin alike.
    fields = [["josé peña", ""], ["maximiliano fernández uno"], ["maximiliano fernández dos", "ana"], []]
    texts = [b"".join(f.encode() + substrings.FIELD_END for f in row) for row in fields]
    whole = [f for row in fields for f in row]
    parts = {f[i:j] for f in whole for i in range(len(f)) for j in range(i + 1, len(f) + 1)}
    terms = sorted(parts | {p + "x" for p in parts} | {"fernández tres", "_", "%", "_%uno", "j_s_ p", "a*z d_s", "ana_", "uno%max", "é_e"})
    found = set(substrings.TextIndex(texts).look_up(terms, 1)[0].tolist())
    assert substrings.any_contains(texts, terms).tolist() == [i in found for i in range(len(terms))]
    assert {terms[i] for i in found} == parts | {"_", "%", "_%uno", "j_s_ p", "a*z d_s"}
    assert substrings.any_contains([], ["a", "_", "%"]).tolist() == [False] * 3


def test_misses_are_counted_without_listing_matches(tables):
    # One match settles a search, so rows are only tested for one, and not carried along.
    plan = search.search_miss_report(*tables(TERMS, NAMES))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "newest" not in plan
