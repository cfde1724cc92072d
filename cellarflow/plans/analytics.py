"""Sales analytics jobs over the cleaned lines, each line counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarflow.operators import analytics
from cellarflow.plans.layers import Layers


def sales_by_distributor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and line counts per distributor."""
    return analytics.sales_by_distributor_month(Layers(spark, data_dir).sales_bronze)


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per sales region, with the region code."""
    return analytics.sales_by_region_month(Layers(spark, data_dir).sales_bronze)


def running_total_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative monthly sales per brand."""
    return analytics.running_total_by_brand(Layers(spark, data_dir).sales_bronze)


def moving_average_3m_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-calendar-month moving average per brand."""
    return analytics.moving_average_3m_by_brand(Layers(spark, data_dir).sales_bronze)


def yoy_growth_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth against the same month one year earlier, per brand."""
    return analytics.yoy_growth_by_brand(Layers(spark, data_dir).sales_bronze)


def pareto_brands_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distributor, the leading brands that make up 80% of its positive sales."""
    return analytics.pareto_brands_by_distributor(Layers(spark, data_dir).sales_bronze)


def daily_sales_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series per distributor with missing days as zero."""
    return analytics.daily_sales_gap_filled(Layers(spark, data_dir).sales_flagged)


def distributor_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per distributor spread over channel-group columns."""
    m = Layers(spark, data_dir)
    return analytics.distributor_channel_pivot(m.sales_bronze, m.dim_channel)


def weekly_sales_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per ISO-8601 week."""
    return analytics.weekly_sales_iso(Layers(spark, data_dir).sales_bronze)


def top_brands_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling brands."""
    return analytics.top_brands_overall(Layers(spark, data_dir).sales_bronze)


def brand_rank_per_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ranking of brands within each distributor."""
    return analytics.brand_rank_per_distributor(Layers(spark, data_dir).sales_bronze)


def sales_by_channel_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by channel group and type with subtotals and a grand total."""
    m = Layers(spark, data_dir)
    return analytics.sales_by_channel_group_rollup(m.sales_bronze, m.dim_channel)
