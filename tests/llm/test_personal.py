"""Fixed patterns against plain regular expressions, and what the field adds. All data here is made up for the tests."""

import hashlib
import random
import re

from rosterflow.llm import personal, queries

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
MADE_UP = ["call +1 (249) 555-6835 now", "mail jo.b@mail8.example.com or", "at 79.197.74.40 today", "paid 4348649190265535 ok", "Version 2.0. and 3 of 17", "page 12, 1999-2001"]


def plain(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    keep = [lambda m: True, lambda m: all(int(p) < 256 for p in m[0].split(".")), lambda m: 16 <= len(number(m)) <= 19 and personal.luhn(number(m)), lambda m: 8 <= len(number(m)) <= 15]
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if keep[k](m)]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["@", "a", "b.c", "+", "1", "25", "300", ".", "-", " ", "(", ")", "4348649190265535", "4111 1111 1111 1111", "é", "_", "\n"]
    for text in MADE_UP + ["".join(rng.choice(parts) for _ in range(40)) for _ in range(4000)]:
        assert personal.base_spans(text) == plain(text), text
    assert personal.base_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_field_adds_other_spellings():
    model = personal.train(MADE_UP * 4)
    text = "ring (617) 555-0142 or write kim.l (at) mail3.example.org, Version 2.0. of 18"
    got = [(personal.KINDS[k], text[s:e], base) for k, s, e, base in personal.all_spans(text, model)]
    assert got == [("email", "kim.l (at) mail3.example.org", False), ("phone", "(617) 555-0142", False)]


def test_columns(spark):
    rows = [(i, t) for i, t in enumerate([*MADE_UP, None, "", "+1 (249) 555-6835, 4348649190265535"])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = personal.fit(docs)
    got = {r.doc_id: r for r in docs.select("doc_id", personal.find_spans(docs.text, model).alias("s"), personal.redact(docs.text, model).alias("r")).collect()}
    assert got[0].r == "call <phone> now" and got[1].r == "mail <email> or" and got[4].r == MADE_UP[4]
    assert got[6].s == [] and got[6].r is None and got[7].r == "" and got[8].r == "<phone>, <card>"
    assert personal.fit(docs.limit(0)) and docs.limit(0).select(personal.redact(docs.text, model)).count() == 0


def test_job_over_all_documents(spark, data_root):
    tables = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = queries.find_personal_data(spark, tables).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain(texts[r.doc_id])
        written = ",".join(f"{personal.KINDS[k]}:{s}:{e}" for k, s, e in want)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for k, *_ in want) for i in range(4)]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest() and set(written.split(",")) <= set(r.spans.split(","))
