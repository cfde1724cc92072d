"""Sales analytics at the bronze grain: each cleaned line counted once (no fan-out).

All of them aggregate first (partial aggregation map-side, so a hot distributor or brand
collapses to one row per task before the shuffle) and only then apply windows, whose
partitions hold one row per month or brand of a group rather than raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarflow.functions import calendar, text
from cellarflow.operators import ranking
from cellarflow.operators.kpis import as_double

USD = "USD_VOLUME"


def line_brand(bronze: DataFrame) -> Column:
    """The brand split from the line's own BRAND_NM."""
    return text.brand_and_flavor(F.col("BRAND_NM"))[0]


def brand_totals(bronze: DataFrame, **keys: Column) -> DataFrame:
    """Exact totals `t` per brand and `keys`. Lines are summed by raw name first, so that names are split once for each sum and not for each line."""
    sums = bronze.groupBy("BRAND_NM", *(c.alias(name) for name, c in keys.items())).agg(F.sum(USD).alias("t"))
    return sums.groupBy(*keys, line_brand(sums).alias("brand")).agg(F.sum("t").alias("t"))


def sales_by_distributor_month(bronze: DataFrame) -> DataFrame:
    d = F.col("DATE")
    return (bronze.groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"),
                           calendar.year(d).alias("year"), calendar.month(d).alias("month"))
            .agg(as_double(F.sum(USD)).alias("total_sales_usd"), F.count(F.lit(1)).alias("n_lines")))


def sales_by_region_month(bronze: DataFrame, region_col: str = "REGION") -> DataFrame:
    d = F.col("DATE")
    totals = (bronze.groupBy(F.col(region_col).alias("region_name"), calendar.year(d).alias("year"),
                             calendar.month(d).alias("month"))
              .agg(as_double(F.sum(USD)).alias("total_sales_usd")))
    return totals.select("region_name", text.region_code(F.col("region_name")).alias("region_code"),
                         "year", "month", "total_sales_usd")


def brand_month_totals(bronze: DataFrame) -> DataFrame:
    """Exact monthly totals per line brand: (brand, year, month, month_total decimal)."""
    d = F.col("DATE")
    totals = brand_totals(bronze, year=calendar.year(d), month=calendar.month(d))
    return totals.select("brand", "year", "month", F.col("t").alias("month_total"))


def _by_month(frame_start: int, frame_end: int):
    mi = calendar.month_index(F.col("year"), F.col("month"))
    return Window.partitionBy("brand").orderBy(mi).rangeBetween(frame_start, frame_end)


def running_total_by_brand(bronze: DataFrame) -> DataFrame:
    monthly = brand_month_totals(bronze)
    running = F.sum("month_total").over(_by_month(Window.unboundedPreceding, 0))
    return monthly.select("brand", "year", "month", as_double("month_total").alias("month_total"),
                          as_double(running).alias("running_total"))


def moving_average_3m_by_brand(bronze: DataFrame) -> DataFrame:
    """Average over this and the two preceding calendar months; a month without lines
    counts as 0 (the range frame simply has no row for it)."""
    monthly = brand_month_totals(bronze)
    three = F.sum("month_total").over(_by_month(-2, 0))
    return monthly.select("brand", "year", "month", as_double("month_total").alias("month_total"),
                          (three.cast("double") / 3).alias("avg_3m"))


def yoy_growth_by_brand(bronze: DataFrame) -> DataFrame:
    monthly = brand_month_totals(bronze)
    prev = F.first("month_total").over(_by_month(-12, -12))
    out = monthly.select("brand", "year", "month", as_double("month_total").alias("month_total"),
                         as_double(prev).alias("prev_year_total"))
    yoy = F.when(F.col("prev_year_total") != 0,
                 (F.col("month_total") - F.col("prev_year_total")) / F.col("prev_year_total"))
    return out.withColumn("yoy", yoy)


def pareto_brands_by_distributor(bronze: DataFrame, cutoff: str = "0.8") -> DataFrame:
    """Leading brands of each distributor up to and including the first to reach
    `cutoff` of its positive brand sales. The test is done on exact decimals."""
    totals = (bronze.groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"),
                             line_brand(bronze).alias("brand"))
              .agg(F.sum(USD).alias("t")).where(F.col("t") > 0))
    order = Window.partitionBy("distributor").orderBy(F.desc("t"), F.asc("brand"))
    upto = F.sum("t").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = F.sum("t").over(Window.partitionBy("distributor"))
    ranked = totals.select("distributor", "brand", "t", F.row_number().over(order).cast("bigint").alias("position"),
                           upto.alias("upto"), base.alias("base"))
    kept = ranked.where((F.col("upto") - F.col("t")) < F.col("base") * F.lit(cutoff).cast("decimal(4,3)"))
    return kept.select("distributor", "position", "brand", as_double("t").alias("total_sales_usd"),
                       (F.col("upto").cast("double") / F.col("base").cast("double")).alias("cum_share"))


def daily_sales_gap_filled(flagged: DataFrame) -> DataFrame:
    """Per distributor, every calendar day from its first to its last dated sale; days
    without lines are 0. Default-dated lines are left out."""
    dated = flagged.where(~F.col("DATE_DEFAULTED"))
    daily = (dated.groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"), F.to_date("DATE").alias("day"))
             .agg(F.sum(USD).alias("t"), F.count(F.lit(1)).alias("n")))
    spans = daily.groupBy("distributor").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("distributor", F.explode(F.sequence("first", "last")).alias("day"))
    return (days.join(daily, ["distributor", "day"], "left")
            .select("distributor", "day",
                    F.coalesce(as_double("t"), F.lit(0.0)).alias("total_sales_usd"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_lines")))


# Channel groups that get their own column in the distributor pivot, with column names.
PIVOT_GROUPS = [("GROCERY", "grocery"), ("CONVENIENCE", "convenience"), ("ON PREMISE", "on_premise"),
                ("LEISURE", "leisure"), ("TRAVEL", "travel"), ("INSTITUTIONAL", "institutional"),
                ("OTHER", "other")]


def distributor_channel_pivot(bronze: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """One row per distributor with its sales per channel group, as conditional sums in
    a single aggregation (no pivot pre-pass)."""
    from cellarflow.operators.joins import broadcast_if_bounded
    groups = broadcast_if_bounded(dim_channel.select("TRADE_CHNL_DESC", F.col("TRADE_GROUP_DESC").alias("g")))
    lines = bronze.join(groups, "TRADE_CHNL_DESC", "left")
    zero = F.lit(0).cast("decimal(18,4)")
    named = [g for g, _ in PIVOT_GROUPS]
    cells = [F.sum(F.when(F.col("g") == g, F.col(USD)).otherwise(zero)).alias(c) for g, c in PIVOT_GROUPS]
    cells.append(F.sum(F.when(F.col("g").isNotNull() & ~F.col("g").isin(named), F.col(USD))
                       .otherwise(zero)).alias("other_groups"))
    cells.append(F.sum(F.when(F.col("g").isNull(), F.col(USD)).otherwise(zero)).alias("unmatched"))
    cells.append(F.sum(USD).alias("total"))
    out = lines.groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor")).agg(*cells)
    return out.select("distributor", *[as_double(c).alias(c) for c in out.columns[1:]])


def weekly_sales_iso(bronze: DataFrame) -> DataFrame:
    d = F.col("DATE")
    return (bronze.groupBy(calendar.iso_year(d).alias("iso_year"), calendar.iso_week(d).alias("iso_week"))
            .agg(as_double(F.sum(USD)).alias("total_sales_usd"), F.count(F.lit(1)).alias("n_lines")))


def top_brands_overall(bronze: DataFrame, n: int = 10) -> DataFrame:
    totals = bronze.groupBy(line_brand(bronze).alias("brand")).agg(F.sum(USD).alias("t"))
    top = ranking.global_top_n(totals, [F.desc("t"), F.asc("brand")], n)
    return top.select("rank", "brand", as_double("t").alias("total_sales_usd"))


def brand_rank_per_distributor(bronze: DataFrame) -> DataFrame:
    totals = (bronze.groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"),
                             line_brand(bronze).alias("brand"))
              .agg(F.sum(USD).alias("t")))
    ranked = ranking.dense_rank_in_group(totals, ["distributor"], [F.desc("t")])
    return ranked.select("distributor", "brand", as_double("t").alias("total_sales_usd"), "rank")


def sales_by_channel_group_rollup(bronze: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Totals per (group, type), per group and overall, over lines whose channel is in
    the lookup."""
    from cellarflow.operators.joins import broadcast_if_bounded
    dims = broadcast_if_bounded(dim_channel.select("TRADE_CHNL_DESC", F.col("TRADE_GROUP_DESC").alias("trade_group"),
                                                   F.col("TRADE_TYPE_DESC").alias("trade_type")))
    lines = bronze.join(dims, "TRADE_CHNL_DESC", "inner")
    rolled = (lines.rollup("trade_group", "trade_type")
              .agg(F.sum(USD).alias("t"), F.count(F.lit(1)).alias("n_lines"), F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "type").when(F.col("gid") == 1, "group").otherwise("all")
    return rolled.select(level.alias("level"), "trade_group", "trade_type",
                         as_double("t").alias("total_sales_usd"), F.col("n_lines").cast("bigint"))
