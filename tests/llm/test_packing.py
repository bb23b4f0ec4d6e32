"""Token ids against the tokenizer's own, and packed pieces against the rules they must keep."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from rosterflow.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "Plain words, here.", "don't  it's 'tis x's'", "ÉCOLE élève… naïve—so", "ΣΊΣΥΦΟΣ İstanbul ǅ", "a b c\x1cd\x85e", "1234 x2y ²½ 3.14!!",
       "<|endoftext|> <|ENDOFTEXT|> a<|x", "été Å", "日本語 テキスト, हिन्दी", "....,,,;; ''' \"quote\"", "ﬁn ß ẞ _under_score_ \U0001f600\U0001f600"]


def test_word_ids_equal_the_tokenizers():
    tokenizer = Tokenizer.from_file(FILE)
    words = packing.WordIds(open(FILE, encoding="utf-8").read())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abzAZé ß.,'\"-1² \n\tñ…") for _ in range(60)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(words.text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_patterns_use_every_piece_once():
    rng = np.random.default_rng(3)
    for n, most in ((1, 65), (5, 65), (20, 30)):
        sizes = np.sort(rng.choice(np.arange(1, most), n, replace=False))
        demand = rng.integers(1, 400, n).astype(float)
        plan = packing.patterns(sizes, demand, 64)
        assert (sum(t * c for t, c in plan) == demand).all() and all(t > 0 and c @ sizes <= 64 for t, c in plan)
        least = (sizes @ demand) / 64
        assert n < 20 or sum(t for t, _ in plan) <= 1.01 * least + 2


def test_pieces_and_sequences(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["one", "Two", "trois", "4"]) for _ in range(rng.randrange(0, 300))), "x", 1) for i in range(300)] + [(7, None, "y", 2), (7, None, "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length string, piece_id int")
    got = packing.pack(packing.token_pieces(docs, FILE, length=64), length=64, classes=16).collect()
    tokenizer, of = Tokenizer.from_file(FILE), {}
    for r in got:
        of.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    for i, text, *_ in rows[:300]:
        ids = [t for r in sorted((r for r in got if r.doc_id == i and not (i == 7 and r.doc_tokens == 1)), key=lambda r: r.start) for t in r.ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    for parts in of.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sum(r.doc_tokens == 1 for r in got) >= 2
    assert packing.pack(packing.token_pieces(docs.limit(0), FILE)).count() == 0
