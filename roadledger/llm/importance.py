"""Quality selection by importance resampling.

Two hashed n-gram models describe the text wanted and the text at hand: bucket
frequencies of single words and word pairs, over labelled good documents and
over all documents. A document's weight is the log ratio of the two models. A
sample that follows the wanted distribution is the ``k`` documents with the
largest weight plus Gumbel noise.

A few insults hardly move the weight of a long text. A second ratio therefore
compares labelled toxic documents with wanted ones word by word, and a document
is judged by its worst stretch. What is too toxic takes no part in the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, doc_order, text_digest, unused, written
from roadledger.llm.words import bare, hash_words, slices

#: Buckets of the n-gram models; the models are the only thing the driver gathers.
BUCKETS = 1 << 16
#: Labelled documents that describe the wanted text, at most.
TARGET_SAMPLE = 20_000
#: Share of wanted documents that the selection keeps.
TARGET_RECALL = 0.998
#: Weights are stated for this many n-grams, so that long texts do not count more.
SCALE = 200
#: Words of the raw model that the wanted model starts from.
PRIOR = BUCKETS / 10
#: Labelled toxic documents that the second ratio learns from, at most.
TOXIC_SAMPLE = 20_000
#: Words over which toxicity adds up, and the share of wanted documents that reach no such stretch as the limit.
STRETCH = 50
CLEAN_SHARE = 0.995
#: Bytes of text turned into n-grams at a time.
SLICE = 2_000_000


def _ngrams(words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and word pair, and the text each comes from."""
    hashes, starts = hash_words(words)
    owner = np.repeat(np.arange(len(words)), np.diff(starts))
    inner = owner[1:] == owner[:-1]
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[inner] >> np.uint64(20)
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[:-1][inner]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, how often each bucket occurs in documents of each part (0 and 1: wanted; -1: the rest)."""
    totals = np.zeros((3, BUCKETS), np.int64)
    for batch in (part for whole in batches for part in slices(whole)):
        buckets, owner = _ngrams([(t or "").split() for t in batch.column("text").to_pylist()])
        parts = batch.column("part").to_numpy(zero_copy_only=False)[owner]
        for part in (-1, 0, 1):
            totals[part] += np.bincount(buckets[parts == part], minlength=BUCKETS)
    used = np.flatnonzero(totals.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *[pa.array(totals[p][used]) for p in (-1, 0, 1)]], names=["bucket", "rest", "even", "odd"]
    )


def _log_ratio(wanted: np.ndarray, everything: np.ndarray) -> np.ndarray:
    base = (everything + 0.01) / (everything.sum() + 0.01 * BUCKETS)
    return np.log((wanted + PRIOR * base) / (wanted.sum() + PRIOR) / base)


def fit_ratios(docs: DataFrame, part: Column) -> np.ndarray:
    """The log ratio of the wanted to the raw model for each bucket, by part.

    ``part`` is 0 or 1 for documents that describe the wanted text, in two
    halves, and -1 for the rest. A wanted document is weighed by the other
    half's model, so its weight is comparable with that of a new document.
    """
    counted = docs.select("text", part.alias("part")).mapInArrow(_count, "bucket long, rest long, even long, odd long")
    table = np.zeros((BUCKETS, 3))
    for row in counted.groupBy("bucket").agg(F.sum("rest"), F.sum("even"), F.sum("odd")).collect():
        table[row[0]] = row[1:]
    rest, even, odd = table.T
    everything = rest + even + odd
    # Indexed by part: halves see each other's model, -1 (the last) sees both.
    ratios = [_log_ratio(odd, everything), _log_ratio(even, everything), _log_ratio(even + odd, everything)]
    return np.stack(ratios).astype(np.float32)


def gumbel_noise(seed: int) -> Column:
    """Standard Gumbel noise that depends on the document alone, so repeated tasks agree."""
    bits = F.shiftrightunsigned(F.xxhash64(doc_order(), text_digest(), F.lit(seed)), 11)
    return -F.log(-F.log((bits + F.lit(0.5)) / F.lit(2.0**53)))


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The k-th largest value of a column; null without values or for k under 1.

    Counts values in 1,024 equal bins, goes on with the bin that holds the k-th
    and stops when that bin has one value left, so only bin counts are gathered.
    """
    value = F.col(column)
    values = values.where(value.isNotNull())
    low, high = values.agg(F.min(value), F.max(value)).first()
    if low is None or k < 1:
        return None
    while low < high:
        bin_ = F.floor((value - F.lit(low)) / F.lit((high - low) / 1024))
        rows = values.where(value.between(low, high)).groupBy(bin_).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, count, least, most in sorted(rows, reverse=True):
            if k <= count:
                low, high = least, most
                break
            k -= count
        else:
            return low
    return low


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each word occurs, by half and label."""
    for batch in (part for whole in batches for part in slices(whole)):
        found: dict[str, list[int]] = {}
        places = zip(batch.column("half").to_pylist(), batch.column("toxic").to_pylist(), strict=True)
        for text, (half, toxic) in zip(batch.column("text").to_pylist(), places, strict=True):
            for word in {bare(w) for w in set((text or "").split())}:
                found.setdefault(word, [0] * 4)[2 * toxic + half] += 1
        counts = list(zip(*found.values(), strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *[pa.array(c, pa.int64()) for c in counts]], names=["word", "g0", "g1", "t0", "t1"])


def toxic_words(labelled: DataFrame) -> dict[str, tuple[float, float, float]]:
    """Words at least e times as common in toxic documents as in wanted ones: the log ratios.

    ``labelled`` has ``text``, ``half`` and ``toxic`` (0 or 1) of two bounded
    samples. The first two ratios come from the half that a document of half 0
    or 1 is not in, the third from both.
    """
    sizes = dict.fromkeys(((t, h) for t in (0, 1) for h in (0, 1)), 0)
    sizes |= {(r.toxic, r.half): r["count"] for r in labelled.groupBy("toxic", "half").count().collect()}
    words = labelled.mapInArrow(_document_words, "word string, g0 long, g1 long, t0 long, t1 long")
    words = words.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("g0", "g1", "t0", "t1")])

    def ratio(halves: tuple[int, ...]) -> Column:
        toxic, wanted = (sum(sizes[t, h] for h in halves) for t in (1, 0))
        seen = [sum((F.col(f"{kind}{h}") for h in halves), F.lit(0)) for kind in "tg"]
        return F.log((seen[0] + 1) / (seen[1] * (toxic / max(wanted, 1)) + 1))

    ratios = words.select("word", ratio((1,)).alias("a"), ratio((0,)).alias("b"), ratio((0, 1)).alias("c"))
    return {r.word: (r.a, r.b, r.c) for r in ratios.where("greatest(a, b, c) > 1").collect()}


def _worst_stretches(hashes: np.ndarray, starts: np.ndarray, parts: np.ndarray, toxic: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Per text the largest sum of its toxic words' ratios within 50 successive words.

    ``toxic`` has the sorted hashes of the words, their ratios by part, and a
    table of the low bits that any of them has.
    """
    known, ratios, low_bits = toxic
    worst = np.zeros(len(starts) - 1)
    if not len(known):
        return worst
    at = np.flatnonzero(low_bits[hashes & np.uint64(len(low_bits) - 1)])
    place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    same = known[place] == hashes[at]
    at, place = at[same], place[same]
    owner = np.searchsorted(starts, at, "right") - 1
    values = ratios[parts[owner], place]
    total = np.r_[0, np.cumsum(np.where(values > 1, values, 0))]
    first = np.searchsorted(at, np.maximum(at - STRETCH + 1, starts[owner]))
    np.maximum.at(worst, owner, total[1:] - total[first])
    return worst


def weigher(docs: DataFrame, ratios: np.ndarray, words: dict[str, tuple[float, float, float]]) -> Callable[..., Column]:
    """A function of text and part that gives ``weight`` (null without words) and ``toxicity``."""
    hashes, _ = hash_words([list(words)])
    order = np.argsort(hashes)
    low_bits = np.zeros(1 << 20, bool)
    low_bits[hashes & np.uint64(len(low_bits) - 1)] = True
    toxic = hashes[order], np.array([words[w] for w in words]).reshape(-1, 3)[order].T, low_bits
    model = docs.sparkSession.sparkContext.broadcast((ratios, toxic))

    @F.pandas_udf("weight double, toxicity double")
    def weigh(text: pd.Series, part: pd.Series) -> pd.DataFrame:
        ratios, toxic = model.value
        texts, parts, weights, stretches = text.tolist(), part.to_numpy(), [], []
        ends = np.cumsum([len(t or "") for t in texts]) // SLICE
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
            split = [(texts[i] or "").split() for i in rows]
            buckets, owner = _ngrams(split)
            total = np.bincount(owner, ratios[parts[rows][owner], buckets], len(rows))
            count = np.bincount(owner, minlength=len(rows))
            weights.append(np.where(count > 0, SCALE * total / np.maximum(count, 1), np.nan))
            stretches.append(_worst_stretches(*hash_words(split, plain=True), parts[rows], toxic))
        return pd.DataFrame({"weight": np.concatenate(weights), "toxicity": np.concatenate(stretches)})

    return weigh


def labelled_documents(labels: DataFrame) -> DataFrame:
    """Ids of bounded samples of the documents labelled wanted (good and not toxic) and ``toxic``, in two halves (``half``)."""
    mixed = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    wanted = known.where("quality = 1 and toxic = 0").orderBy(mixed, "doc_id").limit(TARGET_SAMPLE)
    toxic = known.where("toxic = 1").orderBy(mixed, "doc_id").limit(TOXIC_SAMPLE)
    half = F.pmod(mixed, F.lit(2)).cast("int").alias("half")
    return wanted.union(toxic).select("doc_id", half, F.col("toxic").cast("int").alias("toxic"))


def with_selection(docs: DataFrame, labels: DataFrame, recall: float = TARGET_RECALL, clean: float = CLEAN_SHARE, seed: int = 0) -> DataFrame:
    """``docs`` with ``log_weight``, ``toxicity``, ``sample_key`` (weight plus noise) and ``selected``.

    Documents whose worst stretch is more toxic than that of the share
    ``clean`` of the labelled wanted documents are left out. Of the others the
    sample has as many as reach the weight that the share ``recall`` of the
    wanted ones reaches. Documents without words have no weight and are not
    selected; rows that repeat a document share its fate; without any labelled
    wanted document everything with words is selected. New columns that
    ``docs`` already has get a trailing underscore.
    """
    weight, toxicity, key, selected, half, toxic, target = (
        unused(docs, n) for n in ("log_weight", "toxicity", "sample_key", "selected", "half", "toxic", "target_id")
    )
    # Bounded samples, so the broadcast is bounded.
    known = written(labelled_documents(labels).toDF(target, half, toxic), "labelled-documents")
    marked = docs.join(F.broadcast(known), F.col("doc_id") == F.col(target), "left").drop(target)
    wanted = F.col(toxic) == 0
    part = F.when(wanted, F.col(half)).otherwise(F.lit(-1))
    labelled = docs.join(F.broadcast(known), F.col("doc_id") == F.col(target)).select("text", F.col(half).alias("half"), F.col(toxic).alias("toxic"))
    labelled = written(labelled, "labelled-texts")
    weigh = weigher(docs, fit_ratios(marked, part), toxic_words(labelled))
    both = unused(marked, "weights")
    weighed = marked.withColumn(both, weigh(F.col("text"), part))
    weighed = weighed.withColumns({weight: F.nanvl(F.col(both)["weight"], F.lit(None).cast("double")), toxicity: F.col(both)["toxicity"]}).drop(both)
    # Stored with the documents: reading a text again costs far less than weighing it again.
    weighed = written(weighed.withColumn(key, F.col(weight) + gumbel_noise(seed)), "importance")
    scores = weighed.select(F.col(weight).alias("w"), F.col(toxicity).alias("t"), F.col(key).alias("s"), wanted.alias("wanted"))
    least, most = scores.where("wanted").agg(F.percentile("w", F.lit(1 - recall)), F.percentile("t", F.lit(clean))).first()
    tolerable = F.col("t") <= F.lit(float("inf") if most is None else most)
    scores = scores.where(tolerable)
    size = scores.where(F.col("w") >= F.lit(float("-inf") if least is None else least)).count()
    bound = kth_largest(scores, "s", size)
    chosen = F.lit(False)
    if bound is not None:
        chosen = F.coalesce(F.col(key) >= F.lit(bound), F.lit(False)) & (F.col(toxicity) <= F.lit(float("inf") if most is None else most))
    return weighed.withColumn(selected, chosen).drop(half, toxic)


def select_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the resampling selects, with their own columns."""
    out = with_selection(docs, labels)
    return out.where(F.col(out.columns[-1])).select(*out.columns[: len(docs.columns)])


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, sampling key and selection of every document of the corpus."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_selection(docs, corpus_table(spark, folder, "labels")).drop("text")
