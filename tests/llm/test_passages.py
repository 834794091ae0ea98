"""Suffix arrays and repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from roadledger.llm import repeated_passages
from roadledger.llm.repeated_passages import without_repeated_passages
from roadledger.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(500):
        s = np.r_[rng.integers(1, rng.integers(2, 5), rng.integers(1, 40)), 0]
        text = s.tolist()
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(s).tolist() == order
        for i, shared in list(enumerate(common_prefixes(s, np.array(order))))[1:]:
            a, b = text[order[i - 1] :], text[order[i] :]
            assert a[:shared] == b[:shared] and (a[shared : shared + 1] != b[shared : shared + 1])


def removed(docs):
    """(bytes, removed, spans, kept) by document."""
    seen, out = {}, {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = [True] * 50
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def test_passages_against_search(spark, data_root):
    rng = random.Random(7)
    base = ["".join(rng.choice("abcé😀 ") for _ in range(400)) for _ in range(4)]
    texts = [None, "", "x" * 500, "x" * 49, "x" * 120, "y\0" * 80, "y\0" * 60]
    for _ in range(60):
        parts = [b[i : i + rng.randint(20, 120)] for b in rng.sample(base, 2) for i in [rng.randint(0, 300)]]
        texts.append("-".join([*parts, str(rng.random())]))
    for _ in range(5):  # a passage twice in one document, each time between the same words
        passage, between = ("".join(rng.choice("defghijk") for _ in range(n)) for n in (400, 200))
        texts += [passage, between.join(["", passage, passage, ""])]
    docs = [(i, t) for i, t in enumerate([*texts, *texts[5:12]])]
    rows = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("doc_id", "text").collect()
    for sample in (docs, [tuple(r) for r in rows]):
        got = without_repeated_passages(spark.createDataFrame(sample, "doc_id long, text string")).collect()
        assert {r.doc_id: (*r.passages[:3], bytes(r.passages.kept)) for r in got} == removed(sample)


def test_passages_of_odd_tables(spark):
    layout = "doc_id long, text string, text_key string, passages int"
    assert without_repeated_passages(spark.createDataFrame([], layout)).collect() == []
    text = "made up for the test: a text longer than fifty bytes"
    rows = [(1, text, None, 1), (1, text, "x", 2), (2, text, "x", 3), (None, "é" + text, None, 4), (None, None, None, 5)]
    got = without_repeated_passages(spark.createDataFrame(rows, layout)).collect()
    size = len(text)
    expected = {1: (size, 0, 0), 2: (size, 0, 0), 3: (size, size, 1), 4: (size + 2, size, 1), 5: (0, 0, 0)}
    assert {r.passages: tuple(r.passages_[:3]) for r in got} == expected
    assert {r.passages: r.text_key for r in got} == {n: k for _, _, k, n in rows}


def test_large_shards_are_sorted_few_times(monkeypatch):
    """One line between ever new words, and one piece shared by chance, in small batches of one shard each."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(30)).encode()
    line = b"made up for the test: a line that very many of the texts hold"
    sizes, search = [], repeated_passages._repeats
    monkeypatch.setattr(repeated_passages, "_repeats", lambda texts, orders: sizes.append(len(texts)) or search(texts, orders))
    for middle, repeats in ((line, 1999), (line[:20], 0)):
        sizes.clear()
        rows = [(7, i, i, 0, word() + middle + word()) for i in range(2000)]
        columns = [pa.array(c) for c in zip(*rows, strict=True)]
        table = pa.table(columns, names=["shard", "doc_order", "text_key", "start", "stretch"])
        found = pa.Table.from_batches(repeated_passages._search(iter(table.to_batches(max_chunksize=20)))).to_pylist()
        spans = {r["text_key"] for r in found if r["start"] <= 30 and r["end"] >= 30 + len(line)}
        assert len(spans) == repeats and (repeats or not found)
        assert sum(sizes) <= 3 * len(rows) * (repeats > 0)
