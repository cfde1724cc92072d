"""Gold KPIs over the star schema.

Each KPI aggregates the fact on surrogate keys first and joins the (much smaller)
aggregate to the dimensions afterwards. Because the final grouping is on dimension
attributes, summing per key and then per attribute equals summing the joined rows, but
the large side never takes part in a join. Sums stay decimal until the end, so totals
are exact regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarflow.functions import calendar
from cellarflow.operators import ranking


def total(col: str = "USD_VOLUME", name: str = "t") -> Column:
    return F.sum(col).alias(name)


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def summed_by_distributor(fact: DataFrame, dim_distributor: DataFrame | None, key: str) -> DataFrame:
    """Totals per distributor label and `key`. Without the dimension, the fact's rows must have the label themselves."""
    if dim_distributor is None:
        return fact.groupBy("BTLR_ORG_LVL_C_DESC", key).agg(total())
    return fact.groupBy("distributor_id", key).agg(total()).join(dim_distributor, "distributor_id")


def top_channels_per_distributor(fact: DataFrame, dim_distributor: DataFrame | None, dim_channel: DataFrame,
                                 n: int = 3) -> DataFrame:
    """Each distributor's n best-selling channel labels; unmatched channels drop out."""
    labelled = (summed_by_distributor(fact.where(F.col("channel_id").isNotNull()), dim_distributor, "channel_id")
                .join(dim_channel, "channel_id")
                .groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("region"),
                         F.col("TRADE_CHNL_DESC").alias("trade_group"))
                .agg(F.sum("t").alias("t")))
    ranked = ranking.top_n_per_group(labelled, ["region"], [F.desc("t"), F.asc("trade_group")], n)
    return (ranked.orderBy("region", "rank")
            .select("region", "trade_group", as_double("t").alias("total_sales_usd")))


def brand_month_totals(fact: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Exact (decimal) totals per (brand_name, year, month) over fact x dim_brand."""
    d = F.col("date")
    per_key = (fact.groupBy("brand_id", calendar.year(d).alias("year"), calendar.month(d).alias("month"))
               .agg(total()))
    return (per_key.join(dim_brand.select("brand_id", F.col("brand").alias("brand_name")), "brand_id")
            .groupBy("brand_name", "year", "month").agg(F.sum("t").alias("t")))


def sales_by_brand_month(fact: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Sales per brand, year and month, rounded to cents (halves away from zero)."""
    return (brand_month_totals(fact, dim_brand)
            .select("brand_name", "year", "month", as_double(F.round("t", 2)).alias("total_sales_usd"))
            .orderBy("brand_name", "year", "month"))


def distributor_brand_totals(fact: DataFrame, dim_brand: DataFrame, dim_distributor: DataFrame | None) -> DataFrame:
    """Exact totals per (region = distributor label, brand_name) over fact x dim_brand."""
    return (summed_by_distributor(fact, dim_distributor, "brand_id")
            .join(dim_brand.select("brand_id", F.col("brand").alias("brand_name")), "brand_id")
            .groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("region"), "brand_name")
            .agg(F.sum("t").alias("t")))


def lowest_brand_per_distributor(fact: DataFrame, dim_brand: DataFrame, dim_distributor: DataFrame | None) -> DataFrame:
    """The brand with the smallest total of each distributor (ties: brand ascending)."""
    totals = distributor_brand_totals(fact, dim_brand, dim_distributor)
    ranked = ranking.top_n_per_group(totals, ["region"], [F.asc("t"), F.asc("brand_name")], 1)
    return (ranked.orderBy("region")
            .select("region", "brand_name", as_double("t").alias("total_sales_usd")))


def share_of(total_col: str, group_cols: list[str]) -> Column:
    """A row's total over its group's total, as doubles; null when the group sums to 0."""
    group_sum = F.sum(total_col).over(Window.partitionBy(*group_cols))
    return F.try_divide(F.col(total_col).cast("double"), group_sum.cast("double"))


def market_share_by_distributor(fact: DataFrame, dim_brand: DataFrame, dim_distributor: DataFrame | None) -> DataFrame:
    totals = distributor_brand_totals(fact, dim_brand, dim_distributor)
    return totals.select("region", "brand_name", as_double("t").alias("total_sales_usd"),
                         share_of("t", ["region"]).alias("share"))


def growth_monthly_by_brand(brand_month: DataFrame) -> DataFrame:
    """Month-over-month growth against the immediately preceding calendar month."""
    mi = calendar.month_index(F.col("year"), F.col("month"))
    w = Window.partitionBy("brand_name").orderBy(mi).rangeBetween(-1, -1)
    prev = F.first("total_sales_usd").over(w)
    out = brand_month.withColumn("prev_sales_usd", prev)
    growth = F.when(F.col("prev_sales_usd") != 0,
                    (F.col("total_sales_usd") - F.col("prev_sales_usd")) / F.col("prev_sales_usd"))
    return out.withColumn("growth", growth)


def channel_mix_over_time(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    d = F.col("date")
    per_key = (fact.where(F.col("channel_id").isNotNull())
               .groupBy(calendar.year(d).alias("year"), calendar.month(d).alias("month"), "channel_id")
               .agg(total()))
    totals = (per_key.join(dim_channel, "channel_id")
              .groupBy("year", "month", F.col("TRADE_CHNL_DESC").alias("channel"))
              .agg(F.sum("t").alias("t")))
    return totals.select("year", "month", "channel", as_double("t").alias("total_sales_usd"),
                         share_of("t", ["year", "month"]).alias("share"))


def portfolio_diversity(bronze: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Distinct brand codes and distinct dim_brand brands sold per distributor."""
    pairs = bronze.select(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"), "CE_BRAND_FLVR").distinct()
    brands = dim_brand.groupBy("CE_BRAND_FLVR").agg(F.collect_set("brand").alias("brands"))
    sold = pairs.join(brands, "CE_BRAND_FLVR", "left").select("distributor", "CE_BRAND_FLVR", F.explode_outer("brands").alias("brand"))
    return sold.groupBy("distributor").agg(F.count_distinct("brand").alias("n_brands"), F.count_distinct("CE_BRAND_FLVR").alias("n_products"))
