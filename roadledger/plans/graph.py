"""Connected clusters of streets that appear together in accident reports.

Two streets are linked when one report mentions both. Connectivity only
needs a spanning set of links, so each report contributes a *star*: every
street it mentions is linked to the report's smallest street code. That is
one link per mention, never all pairs of a report.

Components come from the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a couple of group-bys and joins over the link table, the link
count never grows, and it converges in O(log^2 n) rounds whatever the graph's
diameter. Every round is checkpointed to the cluster's checkpoint folder, so
lineage stays short and a lost executor costs at most one round. A busy hub
street (one avenue holds a tenth of all mentions) only makes its ``min``
aggregate hot, and that is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.plans.warehouse import Warehouse
from roadledger.session import checkpoint_root


def report_street_stars(bridge: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``no``) and star links (``u`` > ``v``) from street mentions."""
    mentions = (
        bridge.select("numero_boletim", "num_logradouro").filter(F.col("num_logradouro").isNotNull()).distinct()
    )
    hubs = mentions.groupBy("numero_boletim").agg(F.min("num_logradouro").alias("_hub"))
    links = (
        mentions.join(hubs, "numero_boletim")
        .filter(F.col("num_logradouro") != F.col("_hub"))
        .select(F.col("num_logradouro").alias("u"), F.col("_hub").alias("v"))
        .distinct()
    )
    nodes = mentions.select(F.col("num_logradouro").alias("no")).distinct()
    return nodes, links


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbourhood member."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(least, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = least.select(F.col("u"), F.col("m").alias("v"))
    out = spokes.union(centre).filter(F.col("u") != F.col("v"))
    return out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(no, componente): each node with the smallest node of its component."""
    checkpoint_root(spark)
    current = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    root = current.groupBy("u").agg(F.min("v").alias("componente"))
    return nodes.join(root, nodes["no"] == root["u"], "left").select(
        "no", F.coalesce(F.col("componente"), F.col("no")).alias("componente")
    )


def street_cooccurrence_components(spark: SparkSession, bridge: DataFrame) -> DataFrame:
    """(num_logradouro, componente, tamanho) for every street mentioned in a stored report."""
    nodes, links = report_street_stars(bridge)
    labels = connected_components(spark, nodes, links)
    sizes = labels.groupBy("componente").agg(F.count(F.lit(1)).cast("bigint").alias("tamanho"))
    return labels.join(sizes, "componente").select(
        F.col("no").cast("bigint").alias("num_logradouro"), F.col("componente").cast("bigint"), "tamanho"
    )


def street_cooccurrence_components_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clusters of streets linked by shared reports, to find isolated parts of the street register."""
    return street_cooccurrence_components(spark, Warehouse.from_raw(spark, raw_dir).boletim_logradouros)
