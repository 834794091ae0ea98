"""Removing passages of 50 bytes or more that an earlier document has too.

Every 50-byte string belongs to a shard chosen by its content: by the smallest
hash among its 16-byte pieces, which neighbouring strings mostly share, so equal
strings always meet and whole stretches of text travel together. Most shards
occur in one text only. Their hashes alone show that, so just the stretches whose
shard stands in several texts are sent. Most stretches of a shard share little more
than its piece; those without a 40-byte piece in common with another are set aside.
The suffixes of the rest are sorted by induced sorting, and repeats read off the
common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.suffix_array import common_prefixes, suffix_array
from roadledger.llm.tables import corpus_table, doc_order, text_digest, unused, written
from roadledger.llm.words import mixed, slices

LENGTH, PIECE, LONG_PIECE = 50, 16, 40  # pieces are whole multiples of 8 bytes
SLICE = 2_000_000  # bytes of text hashed at a time
HASHES = "bucket int, hashes binary, counts binary, texts binary"
STRETCH = "shard long, doc_order long, text_key long, start long, stretch binary"
SPAN = "text_key long, start long, end long"


def _shards(texts: list[bytes], piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """Runs of successive strings with one shard: the shard, number of the text, first and last place in it."""
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    least = eight
    for at in range(8, piece, 8):
        least = mixed(least[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[at:])
    reach, pieces = 1, LENGTH - piece + 1
    while reach < pieces:
        step = min(reach, pieces - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    begins = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]
    starts = np.flatnonzero(begins)
    last = np.r_[starts[1:], len(least)] - 1
    owner = owner[starts]
    last = np.minimum(last, ends[owner] - LENGTH)
    whole = starts <= last
    starts, last, owner = starts[whole], last[whole], owner[whole]
    before = (ends - sizes)[owner]
    return least[starts], owner, starts - before, last - before


def _encoded(batch: pa.RecordBatch) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]


def _short(shards: np.ndarray) -> np.ndarray:
    """The upper five bytes of each shard's number.

    They tell the shards of one bucket apart; should two ever agree, a stretch
    is sent in vain and the search finds no repeat.
    """
    return shards >> np.uint64(24)


def _hashes(buckets: int):
    """The shards of each text, as arrays that are dealt over ``buckets`` by the shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most=SLICE)):
            shards, owner, _, _ = _shards(_encoded(batch))
            keys = batch.column("text_key").to_numpy()
            bucket = (shards % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")  # texts stay together within a bucket
            rows = []
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
                own, counts = np.unique(owner[part], return_counts=True)
                short = np.ascontiguousarray(_short(shards[part])).view(np.uint8).reshape(-1, 8)[:, :5]
                rows.append((bucket[part[0]], short.tobytes(), counts.astype(np.uint32).tobytes(), keys[own].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["bucket", "hashes", "counts", "texts"]
            )

    return deal


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text those of its shards that another text has too.

    Of every shard only the first text is kept in memory, and whether it has
    been reported, so a shard that very many texts share takes no more room.
    """
    shards, texts, told = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def settle() -> pa.RecordBatch:
        nonlocal shards, texts, told
        old = len(shards)
        shards = np.concatenate([shards, *[s for s, _ in waiting]])
        texts = np.concatenate([texts, *[t for _, t in waiting]])
        told = np.r_[told, np.zeros(len(shards) - old, bool)]
        waiting.clear()
        order = np.argsort(shards, kind="stable")  # the text kept before comes first
        shards, texts, told = shards[order], texts[order], told[order]
        first = np.r_[True, shards[1:] != shards[:-1]][: len(shards)]
        begins = np.flatnonzero(first)
        group = np.cumsum(first) - 1
        several = told[begins]
        several[group[texts != texts[begins][group]]] = True
        fresh = np.flatnonzero(several[group] & ~told)
        out = [pa.array(texts[fresh]), pa.array(shards[fresh].view(np.int64))]
        shards, texts, told = shards[begins], texts[begins], several
        return pa.RecordBatch.from_arrays(out, names=["text_key", "shard"])

    held = 0
    for batch in batches:
        for hashes, counts, keys in zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)], strict=True):
            short = np.zeros((len(hashes) // 5, 8), np.uint8)
            short[:, :5] = np.frombuffer(hashes, np.uint8).reshape(-1, 5)
            waiting.append((short.view(np.uint64)[:, 0], np.repeat(np.frombuffer(keys, np.int64), np.frombuffer(counts, np.uint32))))
            held += len(short)
            if held > max(len(shards), 500_000):
                yield settle()
                held = 0
    yield settle()


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run of strings whose shard is among the shared ones of its text."""
    for batch in (part for whole in batches for part in slices(whole, most=SLICE)):
        texts = _encoded(batch)
        shards, owner, start, last = _shards(texts)
        wanted = batch.column("shared").flatten().to_numpy(zero_copy_only=False)
        chosen = np.flatnonzero(np.isin(_short(shards), wanted.astype(np.uint64)))
        shards, owner, start, last = shards[chosen], owner[chosen], start[chosen], last[chosen]
        place = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(shards.view(np.int64)),
                batch.column("doc_order").take(place),
                batch.column("text_key").take(place),
                pa.array(start),
                pa.array([texts[i][a : b + LENGTH] for i, a, b in zip(owner, start, last, strict=True)], pa.binary()),
            ],
            names=["shard", "doc_order", "text_key", "start", "stretch"],
        )


def _repeats(stretches: list[bytes], orders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, start, end) of every part of a stretch made of strings that a stretch of an earlier document has too."""
    sizes = np.array([len(x) + 1 for x in stretches])
    symbols = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8).astype(np.int64) + 2
    begins = np.cumsum(sizes) - sizes
    symbols[begins + sizes - 1] = 1  # ends of stretches
    symbols = np.r_[symbols, 0]
    order = suffix_array(symbols)
    group = np.cumsum(common_prefixes(symbols, order) < LENGTH) - 1
    owner = np.minimum(np.searchsorted(begins, order, side="right") - 1, len(stretches) - 1)
    inside = order + LENGTH < begins[owner] + sizes[owner]
    order, group, owner = order[inside], group[inside], owner[inside]
    earliest = np.full(len(symbols), np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, orders[owner])
    later = earliest[group] < orders[owner]
    at = np.sort(order[later])
    opens = np.flatnonzero(np.diff(at, prepend=-LENGTH - 1) > LENGTH)  # strings that overlap or touch are one part
    start, end = at[opens], at[np.r_[opens[1:], len(at)] - 1] + LENGTH if len(at) else at
    which = np.searchsorted(begins, start, side="right") - 1
    return which, start - begins[which], end - begins[which]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches that double while a shard goes on, so that a large shard is searched few times."""
    waiting: list[pa.RecordBatch] = []
    shard, seen, held = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        first, last = batch.column(0)[0].as_py(), batch.column(0)[-1].as_py()
        waiting.append(batch)
        held += batch.num_rows
        if first == last == shard and held < seen:
            continue
        yield pa.concat_batches(waiting)
        seen = seen + held if first == last == shard else batch.num_rows
        shard, held = last, 0
        waiting.clear()
    if waiting:
        yield pa.concat_batches(waiting)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats in rows sorted by shard and document.

    Documents come in order, so a batch needs of what came before only the
    different stretches of the shard that is still open.
    """
    first: dict[tuple[int, bytes], int] = {}  # shard and stretch to its first document
    known: list[tuple[int, bytes]] = []  # the open shard's stretches, and the long pieces that stand for them
    marks, holders = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in _portions(batches):
        shards, orders, text_keys, starts = (batch.column(i).to_numpy() for i in range(4))
        texts = batch.column(4).to_pylist()
        out = []
        rows: dict[tuple[int, bytes], list[int]] = {}  # a document can have a stretch in several places
        for row, (key, order) in enumerate(zip(zip(shards.tolist(), texts, strict=True), orders.tolist(), strict=True)):
            if first.setdefault(key, order) < order:
                out.append((text_keys[row], starts[row], starts[row] + len(key[1])))
            else:
                rows.setdefault(key, []).append(row)
        old = len(known)
        known.extend(rows)
        fresh, owner, _, _ = _shards([text for _, text in rows], LONG_PIECE)
        marks, holders = np.r_[marks, fresh], np.r_[holders, owner + old]
        # Strings can only be equal in stretches that share a long piece, and one of the two must be new.
        order = np.lexsort((holders, marks))
        begins = np.flatnonzero(np.r_[True, np.diff(marks[order]) != 0][: len(order)])
        lowest, highest = holders[order][begins], holders[order][np.r_[begins[1:], len(order)] - 1] if len(order) else holders
        common = np.repeat((lowest < highest) & (highest >= old), np.diff(np.r_[begins, len(order)]))
        chosen = np.unique(holders[order][common])
        if len(chosen):
            keys = [known[i] for i in chosen]
            which, start, end = _repeats([text for _, text in keys], np.array([first[key] for key in keys]))
            for w, a, b in zip(which, start, end, strict=True):
                for row in rows.get(keys[w], ()):
                    out.append((text_keys[row], starts[row] + a, starts[row] + b))
        if known[0][0] != shards[-1]:  # only the last shard can go on
            going_on = np.array([shard == shards[-1] for shard, _ in known])
            known = [key for key in known if key[0] == shards[-1]]
            first = {key: first[key] for key in known}
            kept = going_on[holders]
            marks, holders = marks[kept], (np.cumsum(going_on) - 1)[holders[kept]]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["text_key", "start", "end"])


def _cut(text: pd.Series, copy: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for body, is_copy, found in zip(text, copy, spans, strict=True):
        data = (body or "").encode("utf-8", "surrogatepass")
        gone = np.full(len(data) + 2, bool(is_copy) and len(data) >= LENGTH)
        gone[[0, -1]] = False
        if found is not None:
            for s in found:
                gone[s["start"] + 1 : s["end"] + 1] = True
        kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes()
        out.append((len(data), len(data) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``passages``: n_bytes, n_removed, n_spans and the ``kept`` bytes of each text.

    A byte goes if it lies in a 50-byte string (of the text in UTF-8) that also
    stands in a document with a smaller id. Repeats within a document stay, and
    documents that share an id count as one; those without an id come last. A
    missing text is empty. The column gets a trailing underscore if needed.
    """
    spark = docs.sparkSession
    key, first, spans = (unused(docs, n) for n in ("text_key", "is_first", "spans"))
    text_key = F.xxhash64(F.coalesce("text", F.lit("")), doc_order())
    # Later copies of a whole text need no search.
    copies = docs.groupBy(text_digest().alias("text_digest")).agg(F.min(F.struct(doc_order().alias("o"), text_key.alias("k"))).alias("first"))
    firsts = written(copies.select(F.col("first.k").alias(key)), "first-copies")
    # Spark sends the texts once for all three uses if ``docs`` has just an id and a text.
    spread = docs.withColumn(key, text_key).repartition(key)
    texts = spread.join(firsts, key).select(F.col(key).alias("text_key"), doc_order().alias("doc_order"), "text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashes = texts.mapInArrow(_hashes(buckets), HASHES).repartitionById(buckets, "bucket")
    shared = hashes.mapInArrow(_shared, "text_key long, shard long").groupBy("text_key").agg(F.collect_list("shard").alias("shared"))
    rows = texts.join(shared, "text_key").mapInArrow(_stretches, STRETCH)
    rows = rows.repartition("shard").sortWithinPartitions("shard", "doc_order")
    found = rows.mapInArrow(_search, SPAN).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias(spans))
    joined = spread.join(firsts.withColumn(first, F.lit(True)), key, "left").join(found.withColumnRenamed("text_key", key), key, "left")
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    cut = cut(F.col("text"), F.col(first).isNull(), F.col(spans))
    return joined.withColumn(unused(joined, "passages"), cut).drop(key, first, spans)


def delete_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus how much of it earlier documents have, and a digest of what is left."""
    cut = without_repeated_passages(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [f"passages.{n}" for n in ("n_bytes", "n_removed", "n_spans")]
    return cut.select("doc_id", *counts, F.sha2("passages.kept", 256).alias("kept_sha256"))
