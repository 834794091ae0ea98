"""Approximate nearest neighbours by cosine, over a graph that NN-descent builds.

Every distinct vector is a node. Random hyperplanes give a first rough neighbour
list; then the neighbours of each node are introduced to one another, since a
neighbour of a neighbour is likely a neighbour, and everyone keeps the nearest
met. Introductions go on until hardly any list changes, which takes more passes
the larger the table. A query walks the finished graph greedily: of the nodes met
so far the nearest are expanded to their neighbours, until none of them is new.

Rows with the same vector share a node, so a vector that a third of the table
repeats costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, written

#: Neighbours per node, first rough lists, and vectors compared at once in those.
NEIGHBOURS, TABLES, CHUNK = 30, 4, 512
#: The graph is finished when a pass of introductions replaces no more than this share of all neighbours.
SETTLED = 0.001
#: Nodes that a query keeps.
BEAM = 100
EDGES = "node long, near array<struct<score: float, id: long>>"


def _unit(vectors: pd.Series | list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    largest = np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    rows = rows / largest
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _nearest(groups: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """For the vectors of each group the nearest others in it, as far as they are nearer than the vector's bound.

    A group has ids, unit vectors and bounds.
    """
    nodes, counts, scores, others = [np.empty(0, np.int64)], [[0]], [np.empty(0, np.float32)], [np.empty(0, np.int64)]
    for ids, units, bounds in groups:
        units = units.astype(np.float64)  # so that a pair has the same rounded score in every group
        near = (units @ units.T).astype(np.float32)
        np.fill_diagonal(near, -2)
        most = min(NEIGHBOURS, len(ids) - 1)
        if most < 1:
            continue
        best = np.argpartition(-near, most - 1, axis=1)[:, :most]
        near = np.take_along_axis(near, best, axis=1)
        closer = near > bounds[:, None]
        count = closer.sum(axis=1)
        nodes.append(ids[count > 0])
        counts.append(count[count > 0])
        scores.append(near[closer])
        others.append(ids[best[closer]])
    pairs = pa.StructArray.from_arrays([np.concatenate(scores), np.concatenate(others)], names=["score", "id"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pairs)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), lists], names=["node", "near"])


def _rough(nodes: DataFrame, size: int, table: int) -> DataFrame:
    """Neighbours among vectors on the same side of most of some random hyperplanes."""
    planes = np.random.default_rng(table).standard_normal((size, 24))

    @F.pandas_udf("long")
    def side(unit: pd.Series) -> pd.Series:
        return pd.Series(((np.stack(unit) @ planes) > 0) @ (1 << np.arange(23, -1, -1)) if len(unit) else np.empty(0, int))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = batch.column("node").to_numpy(), batch.column("unit").flatten().to_numpy().reshape(-1, size)
            chunks = [slice(start, start + CHUNK) for start in range(0, len(ids), CHUNK)]
            yield _nearest((ids[rows], units[rows], np.full(len(ids[rows]), -2)) for rows in chunks)

    ordered = nodes.select("node", "unit", side("unit").alias("side"))
    ordered = ordered.repartitionByRange("side", "node").sortWithinPartitions("side", "node")
    return ordered.mapInArrow(compare, EDGES)


def _merged(edges: DataFrame, graph: DataFrame | None = None) -> DataFrame:
    """One list per node: the nearest of all its lists and of its list in ``graph``; ``fresh`` are those not in that one."""
    edges = edges.withColumn("before", F.lit(None).cast(edges.schema["near"].dataType))
    if graph is not None:
        edges = edges.union(graph.select("node", "near", F.col("near").alias("before")))
    together = F.array_distinct(F.flatten(F.collect_list("near")))
    nearest = F.slice(F.reverse(F.array_sort(together)), 1, NEIGHBOURS)
    lists = edges.groupBy("node").agg(nearest.alias("near"), F.first("before", ignorenulls=True).alias("before"))
    return lists.select("node", "near", F.coalesce(F.array_except("near", "before"), "near").alias("fresh"))


def neighbour_graph(nodes: DataFrame, size: int) -> DataFrame:
    """``near`` neighbours (score, id), nearest first, for every ``node`` with its ``unit`` vector of ``size`` numbers."""
    lists = _rough(nodes, size, 0)
    for table in range(1, TABLES):
        lists = lists.union(_rough(nodes, size, table))
    graph = written(_merged(lists), "rough-neighbours")

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = batch.column("met")
            ends = np.cumsum(met.value_lengths().to_numpy())[:-1]
            ids, bounds, units = met.flatten().flatten()
            units = units.flatten().to_numpy().reshape(-1, size)
            yield _nearest(zip(*(np.split(x, ends) for x in (ids.to_numpy(), units, bounds.to_numpy())), strict=True))

    turn = 0
    while True:
        changed, total = graph.agg(F.sum(F.size("fresh")), F.sum(F.size("near"))).first()
        if (changed or 0) <= SETTLED * (total or 0):
            return graph
        turn += 1
        link = F.transform("near", lambda x: F.struct(x["id"].alias("id"), F.array_contains("fresh", x).alias("fresh")))
        links = graph.select("node", F.inline(link))
        # Of the nodes that list it, a popular node meets a random few, others in each pass.
        place = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "id", F.lit(turn))))
        back = links.select(F.col("id").alias("node"), F.col("node").alias("id"), "fresh").withColumn("place", place)
        meeting = links.union(back.where(F.col("place") <= NEIGHBOURS).drop("place"))
        # Where no one is new, all have met.
        meeting = meeting.withColumn("fresh", F.max("fresh").over(Window.partitionBy("node"))).where("fresh")
        # Only who is nearer than the last of a full list can enter it.
        bound = F.when(F.size("near") < NEIGHBOURS, F.lit(-2.0)).otherwise(F.element_at("near", -1)["score"]).cast("float")
        guests = nodes.select("node", "unit").join(graph.select("node", bound.alias("bound")), "node").withColumnRenamed("node", "id")
        met = meeting.select("node", "id").distinct().join(guests, "id").groupBy("node")
        met = met.agg(F.collect_list(F.struct("id", "bound", "unit")).alias("met")).select("met")
        graph = written(_merged(met.mapInArrow(introduce, EDGES), graph), "neighbours")


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no missing or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of every query row: query_id, rank, vec_id and the cosine as ``score``.

    ``is_query`` selects the queries among the rows of ``table`` (vec_id,
    embedding). Ties go to the smaller id. Vectors without a direction, of
    another length than most, or without an id take no part; an id with several
    vectors counts with each, and repeated rows once.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).distinct()
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = written(rows.where(F.size("vector") == length["n"]).withColumn("node", F.xxhash64("vector")), "vectors")

    @F.pandas_udf("array<float>")
    def unit(vector: pd.Series) -> pd.Series:
        return pd.Series(list(_unit(vector).astype(np.float32)) if len(vector) else [], dtype=object)

    nodes = rows.select("node", "vector").dropDuplicates(["node"])
    nodes = written(nodes.withColumn("unit", unit("vector")), "nodes")
    graph = neighbour_graph(nodes, length["n"])

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", _unit(a), _unit(b)) if len(a) else np.empty(0))

    asking = written(rows.where("asks").select(F.col("node").alias("query"), F.col("vector").alias("asked")).dropDuplicates(["query"]), "queries")
    met = asking.select("query", F.col("query").alias("node"), F.lit(1.0).alias("score"), F.lit(False).alias("expanded"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    while not met.where(~F.col("expanded")).isEmpty():
        fresh = met.where(~F.col("expanded")).join(graph, "node").select("query", F.explode("near.id").alias("node")).distinct()
        fresh = fresh.join(met.select("query", "node"), ["query", "node"], "left_anti").join(nodes.drop("unit"), "node").join(asking, "query")
        fresh = fresh.select("query", "node", cosine("asked", "vector").alias("score"), F.lit(False).alias("expanded"))
        met = met.withColumn("expanded", F.lit(True)).union(fresh).withColumn("place", F.row_number().over(best))
        met = written(met.where(F.col("place") <= BEAM).drop("place"), "search")

    # Of the rows that share a vector, the k + 1 smallest ids can be among the k nearest.
    smallest = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    sharing = rows.select("node", "vec_id").distinct().withColumn("place", smallest).where(F.col("place") <= k + 1).drop("place")
    near = met.join(sharing, "node").select("query", "vec_id", "score")
    close = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    near = written(near.withColumn("place", close).where(F.col("place") <= k + 1).drop("place"), "nearest")
    asked = rows.where("asks").select(F.col("node").alias("query"), F.col("vec_id").alias("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = asked.join(near, "query").where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding of the corpus."""
    return nearest(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
