"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its five-word runs. BagMinHash signs it: every
distinct run owns one Poisson process per weight level (0-1, 1-2, 2-4, 4-8,
...); a point has a time, a component and a height inside its level, and counts
if the run occurs at least that often. A component keeps its earliest point, so
two signatures agree in a component with a probability equal to the weighted
Jaccard similarity. A process stops once its time is past all of the document's
components, so most runs need one or two points.

Documents that agree in a whole band of components meet in one task with their
hashed runs, and their similarity is computed exactly: first with the most typical
text of the band, which links most of a large family at once, then between those
still apart. Only links that join groups leave the task, fewer than there are
texts. Bands too large for one task are compared in parts. Exact copies count as
one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import (
    LAST,
    corpus_table,
    doc_order,
    text_digest,
    unused,
    written,
)
from roadledger.llm.words import hash_words, mixed, plain_words, shingles, slices
from roadledger.plans.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
COMPONENTS = 128
#: Components per band: a pair at the threshold misses all 32 bands about once in 20 million.
ROWS = 4
#: Bytes of hashed runs that are compared in one task at a time; larger bands are dealt into parts.
PART = 16 << 20


def _runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: hash, number of occurrences, text."""
    values, owner = shingles(*hash_words(map(plain_words, texts)), WORDS)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])][: len(values)])
    return values[first], np.diff(np.r_[first, len(values)]), owner[first]


def signatures(texts: list[str | None]) -> np.ndarray:
    """BagMinHash signatures, one row of 64-bit components per text; texts without words have zeros."""
    values, weights, owner = _runs(texts)
    # One process per run and level; level k > 0 holds the heights over 2^(k-1) up to 2^k.
    levels = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    which = np.repeat(np.arange(len(values)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    span = np.where(level == 0, 1, 2 ** np.maximum(level - 1, 0))
    seed = mixed(values[which] + level.astype(np.uint64))
    owner, most = owner[which], weights[which]
    clock = np.zeros(len(which))
    best = np.full(len(texts) * COMPONENTS, np.inf)
    turn = 0
    while len(seed):
        turn += 1
        bits = mixed(seed + np.uint64(turn))
        clock = clock - np.log(((bits >> np.uint64(32)) + 0.5) / 2.0**32) / span
        height = np.where(level == 0, 0, span) + 1 + ((bits >> np.uint64(8)) % span.astype(np.uint64)).astype(np.int64)
        counts = height <= most
        place = owner * COMPONENTS + (bits % np.uint64(COMPONENTS)).astype(np.int64)
        np.minimum.at(best, place[counts], clock[counts])
        going = clock < best.reshape(-1, COMPONENTS).max(axis=1)[owner]
        seed, clock, span, level, owner, most = (x[going] for x in (seed, clock, span, level, owner, most))
    best[np.isinf(best)] = 0
    return mixed(best.view(np.uint64)).reshape(-1, COMPONENTS) * (best.reshape(-1, COMPONENTS) > 0)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text a hash of each band (none without words)."""
    for batch in (part for whole in batches for part in slices(whole, most=2_000_000)):
        full = signatures(batch.column("text").to_pylist())
        bands = np.zeros((len(full), COMPONENTS // ROWS), np.uint64) + np.arange(COMPONENTS // ROWS, dtype=np.uint64)
        for row in range(ROWS):
            bands = mixed(bands * np.uint64(31) + full[:, row::ROWS])
        found = pa.array([b if s.any() else [] for b, s in zip(bands.view(np.int64), full, strict=True)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=["text_digest", "doc_order", "bands"])


def run_elements(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's multiset of runs as a set: a run that occurs n times gives n different 32-bit elements."""
    values, weights, owner = _runs(texts)
    turn = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    elements = (mixed(np.repeat(values, weights) + turn.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    return np.split(elements, np.searchsorted(np.repeat(owner, weights), np.arange(1, len(texts))))


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        runs = pa.array([e.tobytes() for e in run_elements(batch.column("text").to_pylist())], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("text_digest"), runs], names=["text_digest", "runs"])


def joining_links(elements: np.ndarray, starts: np.ndarray, group: np.ndarray, seeks: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs that join groups, so that no similar pair with a member of ``seeks`` stays in two groups.

    Text i has the elements from ``starts[i]`` to ``starts[i + 1]``, one at least.
    """
    sizes, links = np.diff(starts), []
    distinct, code = np.unique(elements, return_inverse=True)
    group = np.unique(group, return_inverse=True)[1]

    def join(text: int) -> None:
        mine = np.zeros(len(distinct), bool)
        mine[code[starts[text] : starts[text + 1]]] = True
        shared = np.add.reduceat(mine[code], starts[:-1], dtype=np.int64)
        near = np.flatnonzero((shared / (sizes + sizes[text] - shared) >= SIMILARITY) & (group != group[text]))
        others, first = np.unique(group[near], return_index=True)
        links.extend((text, other) for other in near[first].tolist())
        group[np.isin(group, others)] = group[text]

    main = -1
    if seeks.all():
        typical = int(np.argmax(np.add.reduceat(np.bincount(code)[code], starts[:-1]) / sizes))
        join(typical)
        main = group[typical]  # pairs within this group need no comparison, and all others have a member outside it
    for text in np.flatnonzero(seeks).tolist():
        if group[text] != main:
            join(text)
    return links


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each part of rows sorted by part; parts may span record batches."""

    def found(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        part, digests, groups = (table.column(c).to_numpy() for c in ("part", "text_digest", "group"))
        seeks = table.column("seeks").to_numpy()
        runs = table.column("runs").to_pylist()
        begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
        ends = np.r_[begins[1:], len(part)]
        closed = len(begins) if last else len(begins) - 1
        pairs = []
        for a, b in zip(begins[:closed].tolist(), ends[:closed].tolist(), strict=True):
            if (groups[a:b] != groups[a]).any():
                elements = np.frombuffer(b"".join(runs[a:b]), np.uint32)
                starts = np.r_[0, np.cumsum([len(r) // 4 for r in runs[a:b]])]
                pairs += [(digests[a + i], digests[a + j]) for i, j in joining_links(elements, starts, groups[a:b], seeks[a:b])]
        rest = table.slice(begins[closed] if closed < len(begins) else len(part))
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["u", "v"]), rest

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        # An open part is looked at again only when it may have ended or the rows have doubled.
        if size >= 2 * waiting[0].num_rows or len(waiting) == 1:
            links, rest = found(pa.Table.from_batches(waiting).combine_chunks(), last=False)
            waiting, size = rest.combine_chunks().to_batches(), len(rest)
            yield links
    if size:
        yield found(pa.Table.from_batches(waiting).combine_chunks(), last=True)[0]


def overlap(left: str | None, right: str | None) -> float:
    """Exact weighted Jaccard similarity of two texts: shared runs over all runs."""
    a, b = run_elements([left, right])
    shared = len(np.intersect1d(a, b))
    return shared / max(1, len(a) + len(b) - shared)


def _in_parts(members: DataFrame, groups: DataFrame, part: int) -> DataFrame:
    """Texts of bands with several parts, arranged so that those outside the band's main group meet all others.

    Every text comes once per part of the outsiders, every outsider once per
    part of the band. Outsiders are few once most of a family is linked.
    """
    now = members.where("parts > 1").join(groups, "text_digest").withColumn("bytes", F.octet_length("runs"))
    sizes = now.groupBy("band", "group").agg(F.sum("bytes").alias("bytes"))
    main = sizes.groupBy("band").agg(F.max_by("group", F.struct("bytes", "group")).alias("main"), F.sum("bytes").alias("all"), F.max("bytes").alias("most"))
    outside = F.ceil((F.col("all") - F.col("most")) / part).cast("int")
    now = now.join(main.withColumn("outside", outside).where("outside > 0"), "band")

    def dealt(by: str) -> Column:
        return F.pmod(F.xxhash64("text_digest"), F.col(by)).cast("int")

    def every(by: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(by) - 1))

    rows = ["text_digest", "group", "runs", "band"]
    everyone = now.select(*rows, F.lit(False).alias("seeks"), dealt("parts").alias("i"), every("outside").alias("j"))
    seekers = now.where(F.col("group") != F.col("main")).select(*rows, F.lit(True).alias("seeks"), every("parts").alias("i"), dealt("outside").alias("j"))
    return everyone.union(seekers).withColumn("part", F.xxhash64("band", "i", "j"))


def _links(rows: DataFrame) -> DataFrame:
    sorted_ = rows.select("part", "text_digest", "group", "seeks", "runs").repartition("part").sortWithinPartitions("part")
    return written(sorted_.mapInArrow(_link, "u long, v long").distinct(), "links")


def text_groups(docs: DataFrame, part: int = PART) -> DataFrame:
    """``text_digest`` of every distinct text with the first document of its group (``first_order``, ``first_digest``)."""
    spark = docs.sparkSession
    keyed = docs.select(text_digest().alias("text_digest"), doc_order().alias("doc_order"), "text")
    signed = keyed.mapInArrow(_sign, "text_digest long, doc_order long, bands array<long>")
    texts = written(
        signed.groupBy("text_digest").agg(F.min("doc_order").alias("doc_order"), F.first("bands").alias("bands")), "signatures"
    )
    bands = texts.select("text_digest", "doc_order", F.explode("bands").alias("band"))
    # Of bands that hold the same texts one is enough.
    same = bands.groupBy("band").agg(F.count("*").alias("texts"), F.sum(F.xxhash64("text_digest").cast("decimal(20,0)")).alias("sum"))
    shared = same.where("texts > 1").groupBy("texts", "sum").agg(F.min("band").alias("band"))
    places = written(bands.join(written(shared.select("band"), "shared-bands").hint("merge"), "band"), "band-texts")
    # One document of each text that shares a band, found without dealing its copies to one task.
    wanted = written(places.select("text_digest", "doc_order").distinct(), "shared-texts")
    # Joined by sorting at every size, so that a run on a part of the corpus tells what the whole will need.
    bodies = keyed.join(wanted.hint("merge"), ["text_digest", "doc_order"], "left_semi").mapInArrow(_elements, "text_digest long, runs binary")
    bodies = written(bodies.dropDuplicates(["text_digest"]), "runs")
    members = places.select("band", "text_digest").join(bodies.hint("merge"), "text_digest")
    sizes = places.join(bodies.select("text_digest", F.octet_length("runs").alias("bytes")), "text_digest")
    sizes = sizes.groupBy("band").agg(F.ceil(F.sum("bytes") / part).cast("int").alias("parts")).where("parts > 1")
    large = written(sizes, "large-bands")
    members = members.join(large, "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    alone = members.withColumns(
        {
            "part": F.xxhash64("band", F.pmod(F.xxhash64("text_digest"), F.col("parts"))),
            "group": F.col("text_digest"),
            "seeks": F.lit(True),
        }
    )
    links = _links(alone)
    nodes = texts.select(F.col("text_digest").alias("no"))
    groups = written(connected_components(spark, nodes, links).toDF("text_digest", "group"), "groups")
    if not large.isEmpty():
        links = links.union(_links(_in_parts(members, groups, part)))
        groups = written(connected_components(spark, nodes, links).toDF("text_digest", "group"), "groups")

    first = F.min(F.struct("doc_order", "text_digest")).alias("first")
    grouped = texts.select("text_digest", "doc_order").join(groups, "text_digest")
    firsts = written(grouped.groupBy("group").agg(first), "group-firsts")
    return written(
        grouped.join(firsts, "group").select(
            "text_digest",
            F.col("first.doc_order").alias("first_order"),
            F.col("first.text_digest").alias("first_digest"),
        ),
        "text-groups",
    )


def with_group(docs: DataFrame) -> DataFrame:
    """``docs`` with ``group_id``: the smallest doc_id of the documents it is a near copy of, itself included.

    Two documents are near copies when their multisets of five-word runs have a
    weighted Jaccard similarity of 0.8 or more; chains of near copies form one
    group. Case and punctuation do not count. A text of fewer than five words is
    one run; texts without words (missing and empty ones count as equal) group
    only with exact copies. The id is null for a group of documents without ids.
    """
    digest, name, mine = unused(docs, "text_digest"), unused(docs, "group_id"), unused(docs, "first_order")
    groups = text_groups(docs).select(F.col("text_digest").alias(digest), F.col("first_order").alias(mine))
    joined = docs.withColumn(digest, text_digest()).join(groups, digest)
    return joined.withColumn(name, F.nullif(F.col(mine), F.lit(LAST))).drop(digest, mine)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of each group of near copies; repeated rows of it stay once."""
    order, digest = unused(docs, "doc_order"), unused(docs, "text_digest")
    firsts = text_groups(docs).select(F.col("first_order").alias(order), F.col("first_digest").alias(digest)).distinct()
    keyed = docs.withColumns({order: doc_order(), digest: text_digest()})
    return keyed.join(firsts, [order, digest], "left_semi").dropDuplicates([order, digest]).drop(order, digest)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with the id of its group of near copies."""
    return with_group(corpus_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "group_id")
