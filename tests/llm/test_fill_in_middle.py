"""Rearranged texts against a plain version and back again. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from roadledger.llm.fill_in_middle import LineEnds, restored, with_middle_last


def test_line_ends_against_search():
    rng = random.Random(2)
    for _ in range(400):
        text = "".join(rng.choice(["\n", "a", "é", "😀", "\r"]) for _ in range(rng.choice([0, 1, 7, 60])))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        ends = LineEnds(text.encode(), block=rng.choice([1, 4, 16]))
        assert ends.n_lines == len(lines)
        for n in range(len(lines) + 1):
            before = "".join(lines[:n])
            assert ends.after(n) == (len(before.encode()), len(before))


def plain_version(doc_id, text, rate=100):
    """(lines, form, characters of prefix and middle, result), straight from the definition."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, use, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or use % 100 >= rate:
        return len(lines), "plain", None, None, text
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts(spark, data_root):
    odd = [None, "", "\n", "\n\n\n", "no break", "a\nb", "<S\n<P\n>\n<M", "has <M> mark\nx", "é\n😀\n" * 3000, "<\n" * 50, "\r\n \r\n"]
    rows = [(i, t, "kept") for i, t in enumerate(odd * 6)] + [(None, "x\ny\nz", None), (5, "x\ny", "again"), (5, "x\ny", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for rate in (100, 40):
        out = with_middle_last(docs, rate=rate).withColumn("back", restored(F.col("arranged"), F.col("form_")))
        got = sorted(map(tuple, out.select("doc_id", "form", "text", "n_lines", "form_", "prefix_chars", "middle_chars", "arranged", "back").collect()), key=repr)
        assert got == sorted(((i, kept, t, *plain_version(i, t, rate), t or "") for i, t, kept in rows), key=repr)
    assert with_middle_last(docs.limit(0)).collect() == []


def test_corpus_texts_come_back(spark, data_root):
    docs = spark.read.parquet(str(data_root / "odd" / "documents.parquet")).select("doc_id", "text")
    out = with_middle_last(docs).withColumn("back", restored(F.col("arranged"), F.col("form")))
    for row in out.collect():
        assert row.back == (row.text or "") and tuple(row[2:7]) != () and row.n_lines == plain_version(row.doc_id, row.text)[0]
