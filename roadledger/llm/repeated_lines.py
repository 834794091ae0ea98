"""Removing runs of lines that already stand earlier in the corpus.

A run is three successive lines, or as few as hold 20 words together, so a long
line counts alone. Shorter repeats stay: headings and list items recur without
being copies. Winnowing keeps the comparison small: of the lines of a run the one
with the smallest hash is the fingerprint. Two equal runs choose the same
fingerprint, so runs are compared only where a fingerprint occurs again. Equal
runs that follow each other form one match, as long as the texts agree in both
directions, and every line of a match is deleted from the later place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import (
    corpus_table,
    doc_order,
    text_digest,
    unused,
    with_document_columns,
    written,
)
from roadledger.llm.words import hash_words, mixed, shingles, slices

#: A repeat of at least this many successive lines is deleted,
RUN = 3
#: or of fewer that hold at least this many words.
LONG = 20


def _lines(text: str | None) -> list[str]:
    """The lines that count: those that hold more than white space, without the space around them."""
    return [line for line in map(str.strip, (text or "").split("\n")) if line]


def line_runs(docs: DataFrame, run: int = RUN, long: int = LONG) -> DataFrame:
    """One row per run of lines: its hash, its fingerprint, its place and its ``size`` in lines.

    ``chosen`` is true once per place that serves as a fingerprint. Documents
    too short for a run have no row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            lines = list(map(_lines, batch.column("text").to_pylist()))
            hashes, starts = hash_words(lines)
            words = np.r_[0, np.cumsum([len(line.split()) for text in lines for line in text])]
            owner = np.repeat(np.arange(len(lines)), np.diff(starts))
            at, ranks = np.arange(len(hashes)), mixed(hashes)
            size, value, place = np.zeros(len(at), int), np.zeros(len(at), np.uint64), at.copy()
            for lines_taken in range(1, run + 1):
                last = at + lines_taken - 1
                going = (size == 0) & (last < starts[1:][owner])  # runs that are still open and have a next line
                here, last = at[going], last[going]
                value[here] = mixed(value[here] * np.uint64(31) + hashes[last])
                place[here] = np.where(ranks[last] < ranks[place[here]], last, place[here])
                done = (words[last + 1] - words[here] >= long) | (lines_taken == run)
                size[here[done]] = lines_taken
            full = size > 0
            owner, place = owner[full], place[full]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(value[full].view(np.int64)),
                    pa.array(hashes[place].view(np.int64)),
                    # The first run that chose the place.
                    pa.array(np.isin(np.arange(len(place)), np.unique(place, return_index=True)[1])),
                    batch.column("doc_order").take(pa.array(owner)),
                    batch.column("text_digest").take(pa.array(owner)),
                    pa.array(at[full] - starts[owner]),
                    pa.array(size[full]),
                ],
                names=["run_hash", "fingerprint", "chosen", "doc_order", "text_digest", "line", "size"],
            )

    rows = docs.select(doc_order().alias("doc_order"), text_digest().alias("text_digest"), "text")
    schema = "run_hash long, fingerprint long, chosen boolean, doc_order long, text_digest long, line long, size long"
    return rows.mapInArrow(find, schema)


def later_repeats(runs: DataFrame) -> DataFrame:
    """For each document the first lines and sizes (``repeats``) of all runs that stand earlier in the corpus.

    Earlier is a smaller doc_id, or the same document before the run begins.
    Each run is compared with its earliest place only, so a run that a third of
    the corpus shares costs one row per place.
    """
    again = runs.groupBy("fingerprint").agg(F.count_if("chosen").alias("places")).where("places > 1")
    # Stored first: Spark can then broadcast the small side or split a frequent key's rows.
    near = runs.join(written(again.select("fingerprint"), "fingerprints"), "fingerprint").drop("fingerprint", "chosen")
    place = F.struct("doc_order", "line")
    earliest = near.groupBy("run_hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    earliest = written(earliest.where("first < last").select("run_hash", "first"), "earliest-runs")
    return (
        near.join(earliest, "run_hash")
        .where((F.col("doc_order") > F.col("first.doc_order")) | (F.col("line") >= F.col("first.line") + F.col("size")))
        .groupBy("doc_order", "text_digest")
        .agg(F.collect_set(F.struct("line", "size")).alias("repeats"))
    )


def _delete():
    @F.pandas_udf("text string, lines_removed long")
    def delete(text: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for body, first in zip(text, repeats, strict=True):
            if body is None or first is None or not len(first):
                kept.append(body)
                removed.append(0)
                continue
            gone = {r["line"] + step for r in first for step in range(r["size"])}
            lines, at, drop = [], -1, False
            for line in body.split("\n"):
                if line.strip():
                    at += 1
                    drop = at in gone
                if not drop:  # blank lines go with the line before them
                    lines.append(line)
            kept.append("\n".join(lines))
            removed.append(len(gone))
        return pd.DataFrame({"text": kept, "lines_removed": removed})

    return delete


def without_repeated_lines(docs: DataFrame, run: int = RUN, long: int = LONG) -> DataFrame:
    """``docs`` with later repeats deleted from ``text``, and the number of lines deleted.

    A repeat has at least ``run`` lines, or fewer with ``long`` words together.
    Lines are equal when they agree apart from white space at their ends; blank
    lines do not count. Every document stays, with an empty text if all its
    lines were repeats. A missing text stays missing. Rows that repeat a
    document count as one and get the same text; documents without an id count
    as one last document. The count is named ``lines_removed``, with a trailing
    underscore if ``docs`` has such a column.
    """
    repeats = later_repeats(written(line_runs(docs, run, long), "line-runs"))
    joined = with_document_columns(docs, repeats, ["repeats"])
    found = joined.columns[-1]
    cut, count = unused(joined, "cut"), unused(docs, "lines_removed")
    joined = joined.withColumn(cut, _delete()(F.col("text"), F.col(found)))
    return joined.withColumns({"text": F.col(cut)["text"], count: F.col(cut)["lines_removed"]}).drop(cut, found)


def delete_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that stand earlier in the corpus."""
    return without_repeated_lines(corpus_table(spark, folder, "documents").select("doc_id", "text"))
