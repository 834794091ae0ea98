"""Finding training documents that hold items of a benchmark.

The benchmark is indexed by word with BM25 impacts, each stated as a share of
the score that an entry keeps even if the heaviest words that a leak may lack are
missing. Every passage of a document is a query. Retrieval
skips by upper bounds, as block-max WAND does: first the sum of the largest
impact each word has anywhere, then that sum within each block of index
entries; only blocks that can reach the threshold are scored. A retrieved item
counts as leaked if the document really holds the word runs of its question and
answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, unused
from roadledger.llm.words import hash_words, plain_words, shingles

K1, B = 1.2, 0.75
#: Passages are two successive stretches of this many words; items are indexed in pieces no longer.
STRETCH = 48
#: An entry is retrieved from the least score it can have in a leak, which counts as 1; the rest is for rounding.
THRESHOLD = 1 - 1e-9
#: Runs of five words; an item leaks if this share of its runs is in the document.
WORDS, OVERLAP = 5, 0.8
#: Index entries per block.
BLOCK = 4
#: Bytes of benchmark text per index; a larger benchmark is searched in several passes.
INDEX_BYTES = 16_000_000

LEAK = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def question_and_answer(text: str | None) -> tuple[str, str]:
    """An item's last sentence is its answer, the rest its question; a single sentence is all question."""
    parts = re.split(r"(?<=[.?!:])\s+|\n+", (text or "").strip())
    return " ".join(parts[:-1]) or parts[0], parts[-1] if len(parts) > 1 else ""


def least_scores(pieces: list[tuple[np.ndarray, np.ndarray]], runs: list[int]) -> np.ndarray:
    """Shares of the full score such that in every leak some piece of the item reaches its own.

    Each piece has the shares of its words and how often each stands in the
    question and in the answer; ``runs`` counts the runs of both. As long as a
    part has one run left, it lacks no more words than runs. A part can also be
    missing as a whole.
    """
    spare = int(sum(runs) * (1 - OVERLAP) + 1e-9)
    least = np.ones(len(pieces))
    for held in ([0, 1], [0], [1]):
        missing = spare - sum(runs[part] for part in (0, 1) if part not in held)
        if missing < 0:
            continue
        left = [(share, counts[held].sum(axis=0)) for share, counts in pieces]
        rest = np.array([share[count > 0].sum() for share, count in left])
        # Some piece of any selection lacks no more than its even part of the missing words.
        chosen = np.flatnonzero(rest >= min(0.5, rest.max()))
        for i in chosen:
            share, count = (x[left[i][1] > 0] for x in left[i])
            heavy = np.argsort(-share / count)
            lost = np.interp(missing // len(chosen), np.r_[0, np.cumsum(count[heavy])], np.r_[0, np.cumsum(share[heavy])])
            least[i] = min(least[i], rest[i] - lost)
    return np.maximum(least, 1e-6)


class ItemIndex:
    """BM25 impacts of benchmark items by word, with block maxima."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids = [i for i, _ in items]
        self.runs = [[shingles(*hash_words([plain_words(p)]), WORDS)[0] for p in question_and_answer(t)] for _, t in items]
        pieces, questions, self.item = [], [], []
        for number, (_, text) in enumerate(items):
            words = plain_words(text)
            asked = len(plain_words(question_and_answer(text)[0]))
            count = -(-len(words) // STRETCH)
            for i in range(count):  # pieces of nearly equal length
                start, end = i * len(words) // count, (i + 1) * len(words) // count
                pieces.append(Counter(words[start:end]))
                questions.append(Counter(words[start : min(end, asked)]))
                self.item.append(number)
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for p in pieces for w in p))}
        frequency = np.bincount([self.words[w] for p in pieces for w in p], minlength=len(self.words))
        idf = np.log(1 + (len(pieces) - frequency + 0.5) / (frequency + 0.5))
        mean = np.mean([p.total() for p in pieces]) if pieces else 1
        self.entries = len(pieces)
        word, entry, impact, counts = [], [], [], []
        for number, piece in enumerate(pieces):
            ids, n = np.array([self.words[w] for w in piece]), np.array(list(piece.values()))
            score = idf[ids] * n * (K1 + 1) / (n + K1 * (1 - B + B * piece.total() / mean))
            word.append(ids)
            entry.append(np.full(len(ids), number))
            impact.append(score / score.sum())
            asked = np.array([questions[number][w] for w in piece])
            counts.append(np.stack([asked, n - asked]))
        if not pieces:
            return
        ends = np.searchsorted(self.item, np.arange(len(items) + 1))
        spans = [(a, b, [len(r) for r in runs]) for a, b, runs in zip(ends[:-1], ends[1:], self.runs, strict=True) if a < b]
        self.least = np.concatenate([least_scores(list(zip(impact[a:b], counts[a:b], strict=True)), runs) for a, b, runs in spans])
        impact = [shares / least for shares, least in zip(impact, self.least, strict=True)]
        word, entry, impact = map(np.concatenate, (word, entry, impact))
        order = np.lexsort((entry, word))
        self.entry, self.impact = entry[order], impact[order]
        self.begin = np.searchsorted(word[order], np.arange(len(self.words) + 1))
        self.largest = np.maximum.reduceat(self.impact, self.begin[:-1])
        # Block maxima, laid out like the postings.
        first = np.flatnonzero(np.diff(word[order] * self.entries + self.entry // BLOCK, prepend=-1))
        self.block, self.block_largest = self.entry[first] // BLOCK, np.maximum.reduceat(self.impact, first)
        self.block_begin = np.searchsorted(word[order][first], np.arange(len(self.words) + 1))

    @staticmethod
    def _rows(begin: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of some words, and which of the words each belongs to."""
        counts = begin[words + 1] - begin[words]
        which = np.repeat(np.arange(len(words)), counts)
        return begin[words][which] + np.arange(len(which)) - (np.cumsum(counts) - counts)[which], which

    def retrieve(self, stretch: np.ndarray, word: np.ndarray) -> dict[int, float]:
        """Best share of its full score for every item that some passage brings to the threshold.

        Takes the distinct words of each stretch; passage i is stretches i and i + 1.
        """
        size, blocks = stretch[-1] + 2, -(-self.entries // BLOCK)
        most = np.bincount(stretch, self.largest[word], size)
        near = most + np.r_[most[1:], 0] >= THRESHOLD
        near |= np.r_[False, near[:-1]]
        stretch, word = stretch[near[stretch]], word[near[stretch]]
        at, which = self._rows(self.block_begin, word)
        bounds = np.bincount(stretch[which] * blocks + self.block[at], self.block_largest[at], size * blocks).reshape(size, -1)
        found: dict[int, float] = {}
        passages, promising = np.nonzero(bounds[:-1] + bounds[1:] >= THRESHOLD)
        for i in np.unique(passages):
            a, b = np.searchsorted(stretch, [i, i + 2])
            at, _ = self._rows(self.begin, np.unique(word[a:b]))
            at = at[np.isin(self.entry[at] // BLOCK, promising[passages == i])]
            scores = np.bincount(self.entry[at], self.impact[at], self.entries)
            for entry in np.flatnonzero(scores >= THRESHOLD):
                found[self.item[entry]] = max(scores[entry] * self.least[entry], found.get(self.item[entry], 0))
        return found

    def search(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """The items a document holds: id, best passage score, overlap of question and of answer."""
        words = plain_words(text)
        if not words or not self.entries:
            return []
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(ids >= 0)
        pairs = np.unique(known // STRETCH * len(self.words) + ids[known])  # distinct words of each stretch
        stretch, word = np.divmod(pairs, len(self.words))
        found = self.retrieve(stretch, word) if len(pairs) else {}
        if not found:
            return []
        held = shingles(*hash_words([words]), WORDS)[0]
        out = []
        for item, score in sorted(found.items()):
            shared = [np.isin(runs, held).sum() if len(runs) else 0 for runs in self.runs[item]]
            sizes = [len(runs) for runs in self.runs[item]]
            if short := [i for i, runs in enumerate(self.runs[item]) if len(runs) == 1]:
                shared = self._short_parts(item, words, shared, short)
            if sum(shared) >= OVERLAP * sum(sizes):
                out.append((self.ids[item], float(score), *(s / n if n else None for s, n in zip(shared, sizes, strict=True))))
        return out

    def _short_parts(self, item: int, words: list[str], shared: list[int], which: list[int]) -> list[int]:
        """A question or answer of fewer than five words is held if the document has it as a run of its own length."""
        for i in which:
            for size in range(1, WORDS):
                runs = shingles(*hash_words([words]), size)[0]
                shared[i] = max(shared[i], int(np.isin(self.runs[item][i], runs).sum()))
        return shared


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items each document holds, by item.

    Case, punctuation and line breaks do not count. Each row is judged by its
    text alone; texts and items without words hold and match nothing. Repeated
    items are one. The column gets a trailing underscore if ``docs`` has one of
    that name.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // INDEX_BYTES) or 1

    def search(part: int):
        # About INDEX_BYTES of text, whatever the benchmark's size.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        @F.pandas_udf(LEAK)
        def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(shared.value)
            names = ("item_id", "score", "question_overlap", "answer_overlap")
            for text in batches:
                yield pd.Series([[dict(zip(names, x, strict=True)) for x in index.search(t)] for t in text])

        return leaks("text")

    return docs.withColumn(unused(docs, "leaks"), reduce(F.concat, [search(part) for part in range(parts)]))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    found = with_leaks(docs, benchmark)
    return found.where(F.size(found.columns[-1]) == 0).drop(found.columns[-1])


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document of the corpus holds, with the overlap of its question and answer."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(docs, corpus_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))
