"""Ranked search against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from roadledger.llm import term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_version(docs, items, best=10):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, wanted in terms.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in wanted}
        scores = []
        for doc, c in counted:
            m = 10 + (90 * c.total() * n_docs) // words if words else 0
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score:
                scores.append((-score, math.inf if doc is None else doc, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores, key=lambda x: x[:2])[:best])]
    return out


def ranked(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    return sorted(map(tuple, term_search.ranked(docs, items, **options).collect()), key=repr)


@pytest.mark.parametrize("part, cells", [(8_000_000, 4_000_000), (40, 6)])
def test_made_up_texts(spark, monkeypatch, part, cells):
    monkeypatch.setattr(term_search, "CELLS", cells)
    rng = random.Random(3)
    words = ["a", "b", "É", "é", "İ", "straße", "x1", " ", "日本", "ab", "B", "the", "the", "the"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "-", "_", "\n", "\x7f", "."]) for _ in range(rng.randint(0, 30))) for _ in range(70)]
    docs = [*enumerate(texts), *enumerate(texts[:15], 100), (None, "the é"), (200, None), (201, ""), (202, " .-"), (3, texts[3]), (203, "the " * 5000)]
    items = [(1, "The a, É"), (2, "nowhere"), (3, None), (4, ""), (5, "ab x1 日本 a a"), (None, "b é"), (5, "straße"), (6, "the"), (6, "the")]
    assert ranked(spark, docs, items, part=part) == sorted(plain_version(docs, items), key=repr)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == ranked(spark, [(1, "a")], []) == []


def test_corpus(spark, data_root):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(str(data_root / "odd" / f"{name}.parquet")).collect()]
    docs, items = read("documents"), read("benchmark")
    assert ranked(spark, docs, items) == sorted(plain_version(docs, items), key=repr)
