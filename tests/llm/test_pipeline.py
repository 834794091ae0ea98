"""All stages one after another on small, odd and empty tables."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline

TABLES = ("documents", "labels", "benchmark")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, data_root, folder):
    folder = str(data_root / folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given, kept = docs.count(), docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= given
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.sequence)):
        texts[r.doc_id] = texts.get(r.doc_id, "") + (r.text or "")
    assert texts == {r.doc_id: r.text or "" for r in kept.collect()}
    assert len(texts) > given / 3
    words = [" ".join(re.findall(r"\w+", t.lower())) for t in texts.values() if t]
    assert len(set(words)) == len(words)
    items = [" ".join(re.findall(r"\w+", r.text.lower())) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text]
    assert not any(f" {item} " in f" {text} " for item in items if len(item.split()) > 12 for text in words)


def test_empty_tables(spark, data_root, tmp_dir):
    for table in TABLES:
        spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet")).limit(0).write.parquet(f"{tmp_dir}/{table}.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).collect() == []
