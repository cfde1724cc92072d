"""Reproducible stratified sampling with exact per-stratum sizes.

Every line gets a pseudo-random rank from a seeded 64-bit hash of its content, so the
sample depends only on the seed and the data, not on partitioning. A stratum keeps the
lines with the k smallest ranks. To find them without ordering a whole stratum in one
task, ranks are bucketed by their top 16 bits: per-(stratum, bucket) counts locate the
bucket holding the k-th rank, every line below it is kept, and only that one bucket's
lines are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BITS = 16


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int, content_cols: list[str]) -> DataFrame:
    """Exactly max(1, round-half-up(fraction * n)) lines of each stratum of n lines."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in content_cols])
    ranked = df.withColumn("_r", h).withColumn("_b", F.shiftrightunsigned(F.col("_r"), 64 - BUCKET_BITS))
    buckets = ranked.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = buckets.groupBy(stratum).agg(F.sum("_c").alias("_size"))
    want = F.greatest(F.lit(1), F.floor(F.col("_size") * F.lit(fraction) + F.lit(0.5))).cast("bigint")
    cum = (buckets.withColumn("_cum", F.sum("_c").over(w)).join(sizes, stratum).withColumn("_k", want)
           .where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
           .select(stratum, F.col("_b").alias("_edge"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_take")))
    marked = ranked.join(F.broadcast(cum), stratum)  # one row for each stratum
    below = marked.where(F.col("_b") < F.col("_edge"))
    edge = marked.where(F.col("_b") == F.col("_edge"))
    order = Window.partitionBy(stratum).orderBy("_r", *[F.asc_nulls_first(c) for c in content_cols])
    edge = edge.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= F.col("_take")).drop("_pos")
    return below.unionByName(edge).drop("_r", "_b", "_edge", "_take")
