"""Exact order statistics per group without gathering a group into one task.

Rows are first reduced to (group, value, count). A range partitioning on (group, value)
then spreads even the hottest group over many tasks in value order. Each row keeps the
number of its partition, and the result is checkpointed, so that everything after it
works on the same partitions. A window ranks the rows of each (partition, group), and a
running sum over the per-(partition, group) totals (at most one row per partition and
group) turns those into ranks within the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarflow import config


def exact_group_quantile_rows(values: DataFrame, group_cols: list[str], value_col: str,
                              positions: DataFrame, partitions: int | None = None) -> DataFrame:
    """For each group and each wanted 1-based rank in `positions` (group_cols + `pos`),
    the value at that rank. `values` holds (group_cols, value, _n) with _n copies."""
    spark = values.sparkSession
    config.ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (values.repartitionByRange(n_parts, *group_cols, value_col)
               .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_part", *group_cols).agg(F.sum("_n").alias("_tot"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    upto = Window.partitionBy("_part", *group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (ordered.withColumn("_upto", F.sum("_n").over(upto)).join(offsets, ["_part", *group_cols])
              .withColumn("_hi", F.col("_upto") + F.col("_off")))
    hit = ranked.join(positions, group_cols).where(
        (F.col("pos") > F.col("_hi") - F.col("_n")) & (F.col("pos") <= F.col("_hi")))
    return hit.select(*group_cols, "pos", value_col)


def exact_group_median(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Median per group (mean of the two middle values for even counts), exact."""
    sizes = values.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))
    positions = sizes.select(*group_cols, F.explode(F.array(
        F.floor((F.col("_size") + 1) / 2), F.ceil((F.col("_size") + 1) / 2))).alias("pos")).distinct()
    picked = exact_group_quantile_rows(values, group_cols, value_col, positions)
    return picked.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))


def robust_outliers(lines: DataFrame, group_cols: list[str], value_col: str, min_lines: int = 20,
                    threshold: float = 3.5, scale: float = 1.4826) -> DataFrame:
    """Lines whose robust z-score (value - median) / (scale * MAD) exceeds the threshold in
    absolute value, for groups with at least `min_lines` lines and a non-zero MAD.

    The lines are read twice, to count their values and to score them. All steps between work on the stored counts."""
    counted = config.stored_once(lines.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n")), "value-counts")
    sizes = counted.groupBy(*group_cols).agg(F.sum("_n").alias("_size")).where(F.col("_size") >= min_lines)
    counted = config.stored_once(counted.join(sizes.select(*group_cols), group_cols), "kept-counts")
    medians = config.stored_once(exact_group_median(counted, group_cols, value_col), "medians")
    devs = (counted.join(medians, group_cols)
            .groupBy(*group_cols, F.abs(F.col(value_col) - F.col("median")).alias("_dev"))
            .agg(F.sum("_n").alias("_n")))
    mads = exact_group_median(config.stored_once(devs, "deviations"), group_cols, "_dev").withColumnRenamed("median", "mad")
    stats = medians.join(mads, group_cols).where(F.col("mad") != 0)
    z = (F.col(value_col).cast("double") - F.col("median").cast("double")) / (F.lit(scale) * F.col("mad").cast("double"))
    scored = lines.join(stats, group_cols).withColumn("robust_z", z)
    return scored.where(F.abs(F.col("robust_z")) > threshold)
