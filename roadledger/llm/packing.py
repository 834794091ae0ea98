"""Packing documents into padded training batches.

Documents are cut into sequences of at most ``longest`` tokens. One global
histogram of sequence lengths decides the bucket boundaries: dynamic programming
finds those that waste the fewest padding tokens. Inside a bucket every batch
holds as many sequences as its token budget allows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, doc_order, quoted, text_digest, unused

#: A word with the white space after it.
WORD = re.compile(r"\S+\s*", re.ASCII)
LONGEST = 2048
BUCKETS = 8
#: Tokens of a batch, padding included.
BUDGET = 65_536
#: Sequences that one task arranges into batches.
SHARE = 50_000


def _parts(longest: int) -> Callable[[pd.Series], pd.DataFrame]:
    """Counts the words of texts and cuts each text before every ``longest``-th of them."""

    def cut(texts: pd.Series) -> pd.DataFrame:
        counts, parts = [], []
        for text in texts:
            count = len(WORD.findall(text or ""))
            starts = [m.start() for m in WORD.finditer(text)][longest::longest] if count > longest else []
            counts.append(count)
            parts.append([text[a:b] for a, b in pairwise([0, *starts, len(text)])] if starts else [text])
        return pd.DataFrame({"count": counts, "parts": parts})

    return cut


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascends. A sequence is padded to the boundary of its bucket.
    """
    total = np.r_[0, np.cumsum(counts)].astype(float)
    # Padded tokens alone decide: the tokens themselves are the same in any split.
    cost = np.r_[0, np.full(len(lengths), np.inf)]
    choices = []
    for _ in range(min(buckets, len(lengths))):
        best, origin = np.r_[0, np.full(len(lengths), np.inf)], np.zeros(len(lengths) + 1, int)
        for end in range(1, len(lengths) + 1):
            padded = cost[:end] + (total[end] - total[:end]) * lengths[end - 1]
            origin[end] = np.argmin(padded)
            best[end] = padded[origin[end]]
        cost = best
        choices.append(origin)
    bounds, end = [], len(lengths)
    for origin in reversed(choices):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = origin[end]
    return bounds[::-1]


def sequences(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``docs`` with one row per sequence: ``sequence`` (from 0), ``n_tokens``, and its part of the text in ``text``.

    The parts of a document, in order, are its whole text. A text without words
    (empty, missing, white space) is one sequence of no tokens.
    """
    cut, number, size = (unused(docs, n) for n in ("cut", "sequence", "n_tokens"))
    parts = F.pandas_udf(_parts(longest), "count long, parts array<string>")
    out = docs.withColumn(cut, parts("text"))
    out = out.select(
        *[quoted(c) for c in docs.columns if c != "text"],
        F.col(cut)["count"].alias(cut),
        F.posexplode(F.col(cut)["parts"]).alias(number, "text"),
    )
    held = F.least(F.col(cut) - F.col(number) * longest, F.lit(longest)).cast("long")
    return out.withColumn(size, held).select(*[quoted(c) for c in docs.columns], number, size)


def packed(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """The sequences of ``docs`` with their ``bucket`` (padded length) and ``batch``.

    Every batch has sequences of one bucket and at most ``budget`` tokens with
    padding (a sequence longer than the budget is a batch alone). Sequences of
    no tokens belong to no bucket and no batch. New columns that ``docs``
    already has get a trailing underscore.
    """
    rows = sequences(docs, longest)
    number, size = rows.columns[-2:]
    bucket, batch = unused(rows, "bucket"), unused(rows, "batch")
    # At most ``longest`` different lengths.
    histogram = rows.where(F.col(size) > 0).groupBy(size).count().orderBy(size).collect()
    lengths, counts = (np.array([r[i] for r in histogram], dtype=int) for i in (0, 1))
    bounds = bucket_boundaries(lengths, counts, buckets)
    fitting, shares, low = F.lit(None).cast("long"), F.lit(1), 0
    for high in bounds:
        inside = F.col(size).between(low + 1, high)
        held = int(counts[(lengths > low) & (lengths <= high)].sum())
        fitting = F.when(inside, F.lit(high).cast("long")).otherwise(fitting)
        shares = F.when(inside, F.lit(-(-held // SHARE))).otherwise(shares)
        low = high
    # A bucket's sequences are dealt into shares, each of which fills its own batches.
    key = F.xxhash64(doc_order(), text_digest(), F.col(number))
    share = unused(rows, "share")
    rows = rows.withColumns({bucket: fitting, share: F.when(fitting.isNotNull(), F.pmod(key, shares)).otherwise(F.pmod(key, F.lit(997)))})
    place = F.row_number().over(Window.partitionBy(bucket, share).orderBy(key)) - 1
    full = F.greatest(F.floor(F.lit(budget) / F.col(bucket)), F.lit(1))
    name = F.concat_ws("-", F.col(bucket), F.col(share), F.floor(place / full))
    return rows.withColumn(batch, F.when(F.col(bucket).isNotNull(), name)).drop(share)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as sequences of at most 2,048 words, in eight length buckets and batches of 65,536 tokens."""
    return packed(corpus_table(spark, folder, "documents").select("doc_id", "text"))
