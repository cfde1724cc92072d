"""Connected components, in a number of rounds that grows with the logarithm of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow import config


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that `links`(a, b) ties to another; the component is its least node.

    Each round ties every node's larger neighbours, then its smaller ones, to the least node it knows, until only stars
    are left. Rounds are checkpointed, so that plans stay short and lost executors cost one round.
    """
    config.ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")
        ).select("l.*").where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Component of every `node` when two nodes sharing a `via` value are linked.

    Returns (node, component) where component is the smallest node in the component.
    Nodes that share a value are each linked to the smallest of them, not to each other.
    """
    edges = config.stored_once(edges.select(node, via).distinct(), "edges")
    least = edges.groupBy(via).agg(F.min(node).alias("b"))
    found = linked_components(edges.join(least, via).select(F.col(node).alias("a"), "b")).withColumnRenamed("node", node)
    return edges.select(node).distinct().join(found, node, "left").select(node, F.coalesce("component", node).alias("component"))


def brand_code_families(bronze: DataFrame) -> DataFrame:
    """Codes linked through shared normalized brand names (trimmed, white space collapsed,
    upper-cased), transitively. Code 'UNKNOWN' and null, blank or 'nan' names are left out."""
    from cellarflow.functions import text

    stripped = text.strip_whitespace(F.col("BRAND_NM"))
    pairs = bronze.select("CE_BRAND_FLVR", "BRAND_NM").distinct()  # names are normalized once each, not on every line
    edges = (pairs.where((F.col("CE_BRAND_FLVR") != "UNKNOWN") & F.col("BRAND_NM").isNotNull()
                          & (stripped != "") & (stripped != "nan"))
             .select("CE_BRAND_FLVR", text.normalized_brand_name(F.col("BRAND_NM")).alias("name")))
    comps = connected_components(edges, "CE_BRAND_FLVR", "name")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return comps.join(sizes, "component").select(
        "CE_BRAND_FLVR", F.col("component").alias("family_id"), F.col("family_size").cast("bigint"))
