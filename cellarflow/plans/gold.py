"""Gold-layer jobs: KPI tables over the star schema.

The KPIs are sums over fact rows, so these jobs feed them the fact summed per
(brand, distributor, channel, region, month) instead of the line-grain fact; the stored
gold job reads the stored fact itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarflow.operators import kpis
from cellarflow.plans.layers import Layers


def sales_top3_tradegroups_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor's three best-selling trade channels."""
    m = Layers(spark, data_dir)
    return kpis.top_channels_per_distributor(m.fact_summary, None, m.dim_channel)


def sales_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by brand, year and month, rounded to cents."""
    m = Layers(spark, data_dir)
    return kpis.sales_by_brand_month(m.fact_summary, m.dim_brand)


def lowest_brand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor's weakest brand."""
    m = Layers(spark, data_dir)
    return kpis.lowest_brand_per_distributor(m.fact_summary, m.dim_brand, None)


def sales_market_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of its distributor's sales."""
    m = Layers(spark, data_dir)
    return kpis.market_share_by_distributor(m.fact_summary, m.dim_brand, None)


def sales_growth_monthly_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of each brand's rounded monthly sales."""
    return kpis.growth_monthly_by_brand(sales_by_brand_month(spark, data_dir))


def sales_channel_mix_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of its month's matched sales."""
    m = Layers(spark, data_dir)
    return kpis.channel_mix_over_time(m.fact_summary, m.dim_channel)


def distributor_portfolio_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brands and brand codes sold per distributor."""
    m = Layers(spark, data_dir)
    return kpis.portfolio_diversity(m.sales_bronze, m.dim_brand)
