"""Ranked search that scans the documents themselves, without an index of them.

The terms of all search items form one Aho-Corasick automaton. Each term stands
in it between two spaces, and so do the words of a text once everything that
separates them has become a space; a match is then always a whole word. One scan
counts in how many documents each term occurs, a second one scores every
document for every item and keeps the best of each task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.llm.tables import LAST, corpus_table, doc_order
from roadledger.llm.words import slices

#: ASCII letters (as lower case), digits and all other characters beyond ASCII make up terms; the rest separates them.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BEST = 10
#: Bytes of item texts that one automaton serves. More items are searched in several rounds.
PART = 8_000_000
#: Scores held at once.
CELLS = 4_000_000


def folded(text: pa.Scalar) -> bytes:
    """The text's terms in lower case, between single or repeated spaces."""
    return b" %b " % bytes(text.as_buffer()).translate(FOLD) if text.is_valid else b" "


def term_automaton(items: list[set[bytes]]) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
    """Finds the terms of all items; term t belongs to the items ``owners[starts[t]:starts[t + 1]]``."""
    terms = sorted(set().union(*items))
    numbers = {t: i for i, t in enumerate(terms)}
    automaton = ahocorasick.Automaton()
    for term, number in numbers.items():
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    if terms:
        automaton.make_automaton()
    pairs = np.array([(numbers[t], i) for i, item in enumerate(items) for t in item], int).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    return automaton, np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1)), pairs[:, 1]


def term_counts(automaton: ahocorasick.Automaton, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and occurrences of every term found, ordered by text."""
    if not len(automaton):
        return (np.empty(0, int),) * 3
    number = itemgetter(1)
    found = [np.fromiter(map(number, automaton.iter(t.decode("latin-1"))), np.int64) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    both, tf = np.unique(owner * len(automaton) + np.concatenate(found), return_counts=True)
    return both // len(automaton), both % len(automaton), tf


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    """Batches in slices of bounded size, with their folded texts and numbers of terms."""
    for batch in (part for whole in batches for part in slices(whole)):
        texts = [folded(t) for t in batch.column("text")]
        yield batch, texts, np.array([len(t.split()) for t in texts], np.int64)


def _statistics(docs: DataFrame, searched: Broadcast, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and the documents that hold each of the automaton's terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = searched.value[0]
        totals = np.zeros(n_terms + 2, np.int64)
        for _, texts, lengths in _texts(batches):
            totals[:-2] += np.bincount(term_counts(automaton, texts)[1], minlength=n_terms)
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["place", "total"])

    totals = np.zeros(n_terms + 2, np.int64)
    # One row per term of the automaton at most.
    for place, total in docs.select("text").mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Places of each item's ``best`` highest scores, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    ordered = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < best]


def _scores(docs: DataFrame, searched: Broadcast, n_items: int, weights: np.ndarray, n_docs: int, words: int, best: int) -> DataFrame:
    """``item`` (its number), ``doc_order`` and ``score``: the best documents of every task for each item."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, starts, owners = searched.value
        fan = np.diff(starts)
        held = [np.empty(0, np.int64)] * 3
        least = np.ones(n_items, np.int64)  # what a document must reach to matter
        for batch, texts, lengths in _texts(batches):
            ids = batch.column("doc_order").to_numpy()
            owner, term, tf = term_counts(automaton, texts)
            norm = 10 + (90 * lengths * n_docs) // max(words, 1)
            value = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * norm[owner]))
            start = 0
            while start < len(texts):
                # As many documents as fit, one at least.
                first = np.searchsorted(owner, start)
                spread = np.cumsum(fan[term[first:]])
                fitting = owner[first + np.searchsorted(spread, CELLS, "right")] if len(spread) and spread[-1] > CELLS else len(texts)
                end = max(start + 1, min(fitting, start + CELLS // max(n_items, 1)))
                part = slice(first, np.searchsorted(owner, end))
                times = fan[term[part]]
                place = np.repeat(starts[term[part]] - np.r_[0, np.cumsum(times)[:-1]][: len(times)], times) + np.arange(times.sum())
                cells = np.zeros((end - start, n_items), np.int64)
                np.add.at(cells, (np.repeat(owner[part] - start, times), owners[place]), np.repeat(value[part], times))
                row, item = np.nonzero(cells >= least)
                held = [np.concatenate(x) for x in zip(held, (item, ids[start + row], cells[row, item]), strict=True)]
                chosen = _best(*held, best)
                held = [x[chosen] for x in held]
                full = np.flatnonzero(np.bincount(held[0], minlength=n_items) == best)
                least[full] = held[2][np.searchsorted(held[0], full, "right") - 1]
                start = end
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["item", "doc_order", "score"])

    rows = docs.select(doc_order().alias("doc_order"), "text")
    return rows.mapInArrow(rank, "item long, doc_order long, score long")


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST, part: int = PART) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A document scores for each of the item's terms that it holds, more for rare
    terms, for repeats and for short documents; documents that score nothing
    have no row. Equal scores go by ascending ``doc_id``, rows without one last.
    Texts under one ``item_id`` (a missing one included) count as one item.
    Repeated rows of ``docs`` are documents of their own. Missing and empty
    texts have no terms. Other columns of both tables play no part.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = max(1, -(-2 * size // part)) if size > part else 1
    for turn in range(rounds):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == turn)
        texts: dict[object, set[bytes]] = {}
        for item, text in chosen.select("item_id", "text").distinct().toLocalIterator():
            texts.setdefault(item, set()).update((text or "").encode().translate(FOLD).split())
        names = list(texts)
        if not names:
            continue
        automaton = term_automaton(list(texts.values()))
        searched = spark.sparkContext.broadcast(automaton)
        n_docs, words, holding = _statistics(docs, searched, len(automaton[0]))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        rows = _scores(docs, searched, len(names), weights, n_docs, words, best)
        order = [F.desc("score"), F.asc("doc_order")]
        # Tasks hand over a few rows per item each; they are thinned out in groups before each item's rows meet.
        for keys in (["item", F.pmod(F.xxhash64("doc_order"), F.lit(256))], ["item"]):
            rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
        known = spark.createDataFrame([(i, n) for i, n in enumerate(names)], f"item long, item_id {kind}")
        doc_id = F.when(F.col("doc_order") != LAST, F.col("doc_order"))
        out = out.union(rows.join(F.broadcast(known), "item").select("item_id", "rank", doc_id.alias("doc_id"), "score"))
    return out


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return ranked(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
