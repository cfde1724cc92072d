"""Silver star schema: five dimensions and the sales fact.

Dimensions are distinct members of bronze columns with MD5-prefix surrogate keys. The
fact keeps the bronze grain. The brand and channel keys are always joined: the brand
join sets row multiplicity (one fact row per raw spelling of a code) and the channel join
decides membership (unmatched labels get a null key). Distributor and region keys are
looked up in stored dimension tables when those are given, and otherwise computed in
place from the same hash, which saves two joins of the large side when the dimensions
are built from the same lines in the same plan.

`fact_monthly_summary` is the fact summed per (brand, distributor, channel, region,
month); every gold KPI is a sum over fact rows, so it can run on the summary instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from cellarflow.functions import calendar, keys, parse, text
from cellarflow.operators import cleaning, joins

DEFAULT_REGION = "DEFAULT_REGION"


def dim_brand(bronze: DataFrame) -> DataFrame:
    """One row per distinct (code, raw name) pair, keyed on the code alone."""
    pairs = bronze.select("CE_BRAND_FLVR", "BRAND_NM").distinct()
    brand, flavor = text.brand_and_flavor(F.col("BRAND_NM"))
    return pairs.select(keys.surrogate_key(F.col("CE_BRAND_FLVR")).alias("brand_id"),
                        "CE_BRAND_FLVR", brand.alias("brand"), flavor.alias("flavor"))


def brand_members(bronze: DataFrame) -> DataFrame:
    """dim_brand with the raw name kept: (brand_id, code, raw name, brand, flavor)."""
    pairs = bronze.select("CE_BRAND_FLVR", "BRAND_NM").distinct()
    brand, flavor = text.brand_and_flavor(F.col("BRAND_NM"))
    return pairs.select(keys.surrogate_key(F.col("CE_BRAND_FLVR")).alias("brand_id"),
                        "CE_BRAND_FLVR", "BRAND_NM", brand.alias("brand"), flavor.alias("flavor"))


def dim_distributor(bronze: DataFrame) -> DataFrame:
    labels = bronze.select("BTLR_ORG_LVL_C_DESC").distinct()
    return labels.select(keys.surrogate_key(F.col("BTLR_ORG_LVL_C_DESC")).alias("distributor_id"),
                         "BTLR_ORG_LVL_C_DESC")


def dim_region(bronze: DataFrame) -> DataFrame:
    """Distinct region values (null is one member, hashed as 'None') with a 3-letter code;
    a single DEFAULT_REGION row when the sales have no region column."""
    col = cleaning.region_column(bronze.columns)
    spark = bronze.sparkSession
    if col is None:
        return spark.range(1).select(
            keys.surrogate_key(F.lit(DEFAULT_REGION)).alias("region_id"),
            F.lit(DEFAULT_REGION).alias("region_name"), F.lit("DEFAULT").alias("region_code"))
    names = bronze.select(F.col(col).alias("region_name")).distinct()
    return names.select(keys.surrogate_key(F.col("region_name"), null_text="None").alias("region_id"),
                        "region_name", text.region_code(F.col("region_name")).alias("region_code"))


def dim_channel(channel_bronze: DataFrame) -> DataFrame:
    """One row per exact channel label; of several rows the smallest (group, type) wins."""
    kept = (channel_bronze.groupBy("TRADE_CHNL_DESC")
            .agg(F.min(F.struct("TRADE_GROUP_DESC", "TRADE_TYPE_DESC")).alias("k")))
    return kept.select(keys.surrogate_key(F.col("TRADE_CHNL_DESC")).alias("channel_id"),
                       "TRADE_CHNL_DESC", F.col("k.TRADE_GROUP_DESC").alias("TRADE_GROUP_DESC"),
                       F.col("k.TRADE_TYPE_DESC").alias("TRADE_TYPE_DESC"))


def dim_date(bronze: DataFrame) -> DataFrame:
    """One row per distinct sale timestamp (times of day kept, no gap filling)."""
    d = F.col("date")
    return (bronze.select(F.col("DATE").alias("date")).distinct()
            .select("date", calendar.year(d).alias("year"), calendar.month(d).alias("month"),
                    calendar.month_name(d).alias("month_name"), calendar.iso_week(d).alias("week"),
                    calendar.weekday_name(d).alias("weekday")))


def dim_date_daily(bronze: DataFrame) -> DataFrame:
    """One row per distinct calendar day with a YYYYMMDD key."""
    d = F.col("date")
    return (bronze.select(F.to_date("DATE").alias("date")).distinct()
            .select(calendar.date_id(d).alias("date_id"), "date", calendar.year(d).alias("year"),
                    calendar.month(d).alias("month"), F.dayofmonth(d).cast("bigint").alias("day"),
                    calendar.month_name(d).alias("month_name"), calendar.iso_week(d).alias("week"),
                    calendar.weekday_name(d).alias("weekday")))


def _amount(bronze: DataFrame) -> Column:
    name = "USD_VOLUME" if "USD_VOLUME" in bronze.columns else cleaning.first_column_containing(bronze.columns, "VOLUME")
    if name is None:
        return F.lit(0).cast("decimal(18,4)")
    is_text = isinstance(bronze.schema[name].dataType, StringType)
    return parse.usd_amount(F.col(name)) if is_text else F.col(name).cast("decimal(18,4)")


def fact_sales(bronze: DataFrame, dim_brand_df: DataFrame | None, dim_channel_df: DataFrame,
               run_ts: datetime, unique_keys: bool = False, dim_distributor_df: DataFrame | None = None,
               dim_region_df: DataFrame | None = None) -> DataFrame:
    """Bronze lines with natural keys swapped for hashed keys.

    With `unique_keys=False` each line joins every dim_brand row of its code, so a code
    with k raw names yields k fact rows per line. With `unique_keys=True` the brand key is
    the hash of the code and each line yields exactly one row. Unmatched channels give a
    null channel_id. Lines are never dropped.

    The amount is `USD_VOLUME`, else the first column whose name contains VOLUME, else 0.
    The date column is `date`, else `DATE`, else the first column whose name contains
    'date' or 'data'. Distributor and region keys are looked up in the given dimension
    tables (left join on the label; null-safe join on the region, so a null region finds
    its member); without them they are computed from the same hash the dimensions use.
    """
    date_col = cleaning.date_column(bronze.columns)
    region_col = cleaning.region_column(bronze.columns)
    facts = bronze.select(
        F.col(date_col).cast("timestamp_ntz").alias("date"), "CE_BRAND_FLVR", "TRADE_CHNL_DESC",
        "BTLR_ORG_LVL_C_DESC", (F.col(region_col) if region_col else F.lit(None).cast("string")).alias("_region"),
        _amount(bronze).alias("USD_VOLUME"))
    if dim_distributor_df is None:
        facts = facts.withColumn("distributor_id", keys.surrogate_key(F.col("BTLR_ORG_LVL_C_DESC")))
    else:
        members = joins.broadcast_if_bounded(dim_distributor_df.select("BTLR_ORG_LVL_C_DESC", "distributor_id"))
        facts = joins.lookup_left_join(facts, members, "BTLR_ORG_LVL_C_DESC")
    if region_col is None:
        first = (dim_region_df.agg(F.coalesce(F.min("region_id"), F.lit("unknown"))).scalar()
                 if dim_region_df is not None else keys.surrogate_key(F.lit(DEFAULT_REGION)))
        facts = facts.withColumn("region_id", first)
    elif dim_region_df is None:
        facts = facts.withColumn("region_id", keys.surrogate_key(F.col("_region"), null_text="None"))
    else:
        regions = joins.broadcast_if_bounded(dim_region_df.select("region_name", "region_id"))
        facts = joins.null_safe_left_join(facts, regions, "_region", "region_name").drop("region_name")
    if unique_keys or dim_brand_df is None:
        facts = facts.withColumn("brand_id", keys.surrogate_key(F.col("CE_BRAND_FLVR")))
    else:
        facts = joins.lookup_left_join(facts, dim_brand_df.select("CE_BRAND_FLVR", "brand_id"), "CE_BRAND_FLVR")
    channels = joins.broadcast_if_bounded(dim_channel_df.select("TRADE_CHNL_DESC", "channel_id"))
    facts = joins.lookup_left_join(facts, channels, "TRADE_CHNL_DESC")
    return facts.select("date", "brand_id", "distributor_id", "channel_id", "region_id", "USD_VOLUME",
                        F.lit(run_ts).cast("timestamp").alias("created_at"))


def fact_sale_ids(fact: DataFrame) -> DataFrame:
    """Adds a unique, rerun-stable sale_id and a YYYYMMDD date_id.

    sale_id is the MD5 of the row's values (not its load time) and its ordinal among
    identical rows. Identical rows are interchangeable, so ordinals 1..n are handed out
    per group of copies without ordering the rows themselves: copies are counted per
    (values, partition), offsets come from a running sum over at most one row per
    partition, and each partition's slice of ordinals is exploded where it lies. A hot
    group of copies is therefore spread over as many tasks as it spans partitions.
    """
    value_cols = ["date", "brand_id", "distributor_id", "channel_id", "region_id", "USD_VOLUME"]
    slices = (fact.select(*value_cols).withColumn("_part", F.spark_partition_id())
              .groupBy(*value_cols, "_part").agg(F.count(F.lit(1)).alias("_n")))
    upto = F.sum("_n").over(Window.partitionBy(*value_cols).orderBy("_part")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    slices = slices.withColumn("_end", upto)
    ordinal = F.explode(F.sequence(F.col("_end") - F.col("_n") + 1, F.col("_end")))
    rows = slices.select(*value_cols, ordinal.alias("_ord"))
    content = F.to_json(F.struct(*value_cols))
    sale_id = F.md5(F.concat_ws("#", content, F.col("_ord").cast("string")))
    return rows.select(sale_id.alias("sale_id"), calendar.date_id(F.col("date")).alias("date_id"),
                       *value_cols)


def fact_monthly_summary(bronze: DataFrame, dim_brand_df: DataFrame, dim_channel_df: DataFrame,
                         one_row_per_cell: bool = True) -> DataFrame:
    """The fan-out fact summed to (brand, distributor, channel, region, month) grain.

    Every gold KPI is a sum over fact rows, so it can run on this summary with identical
    (exact decimal) results. The lines are first summed per natural key and month (a
    partial aggregation on each task, which also collapses hot keys), and only those
    sums meet the brand dimension, so the fan-out multiplies summary rows rather than
    lines. `date` is the first day of the month and `n_rows` the fact rows summed.
    With `one_row_per_cell=False` a cell may be split over several rows (one per raw
    name of its code or per unmatched channel label), which saves an aggregation when
    the result is summed again anyway; such rows also have the distributor's label.
    """
    region = cleaning.region_column(bronze.columns)
    region_key = (keys.surrogate_key(F.col("_region"), null_text="None") if region
                  else keys.surrogate_key(F.lit(DEFAULT_REGION)))
    month_start = F.date_trunc("month", F.col("DATE")).cast("timestamp_ntz")
    sums = (bronze.groupBy("CE_BRAND_FLVR", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC",
                           (F.col(region) if region else F.lit(None).cast("string")).alias("_region"),
                           month_start.alias("date"))
            .agg(F.sum("USD_VOLUME").alias("USD_VOLUME"), F.count(F.lit(1)).alias("n_rows")))
    sums = sums.select("date", "CE_BRAND_FLVR", "TRADE_CHNL_DESC", "BTLR_ORG_LVL_C_DESC",
                       keys.surrogate_key(F.col("BTLR_ORG_LVL_C_DESC")).alias("distributor_id"),
                       region_key.alias("region_id"), "USD_VOLUME", "n_rows")
    with_brand = sums.join(dim_brand_df.select("CE_BRAND_FLVR", "brand_id"), "CE_BRAND_FLVR")
    channels = joins.broadcast_if_bounded(dim_channel_df.select("TRADE_CHNL_DESC", "channel_id"))
    cells = (with_brand.join(channels, "TRADE_CHNL_DESC", "left")
             .select("date", "brand_id", "distributor_id", "channel_id", "region_id", "USD_VOLUME", "n_rows", "BTLR_ORG_LVL_C_DESC"))
    if not one_row_per_cell:
        return cells
    return (cells.groupBy("date", "brand_id", "distributor_id", "channel_id", "region_id")
            .agg(F.sum("USD_VOLUME").alias("USD_VOLUME"), F.sum("n_rows").alias("n_rows")))
