"""Silver-layer jobs: the star schema's dimensions and facts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellarflow.operators import cleaning, dimensions
from cellarflow.plans.layers import Layers
from cellarflow.sources import tables


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_brand


def dim_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_distributor


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_region


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_channel


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_date


def dim_date_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_date_daily(Layers(spark, data_dir).sales_bronze)


def fact_sales(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The sales fact with the brand fan-out (one row per raw spelling of a code)."""
    return Layers(spark, data_dir, run_ts).fact_sales


def fact_sales_unique_keys(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The sales fact with exactly one row per cleaned sales line."""
    return Layers(spark, data_dir, run_ts).fact_sales_unique_keys


def fact_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-line fact with a unique, rerun-stable sale_id and a date_id."""
    return dimensions.fact_sale_ids(Layers(spark, data_dir).fact_sales_unique_keys)


def fact_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-out fact summed per (brand, distributor, channel, region, month), with the
    number of fact rows in each cell; the input the gold KPIs aggregate."""
    m = Layers(spark, data_dir)
    return dimensions.fact_monthly_summary(m.sales_bronze, m.dim_brand, m.dim_channel)


def legacy_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact of the legacy exports, whose date, amount and region columns are found by their names."""
    m = Layers(spark, data_dir)
    lines = cleaning.clean_legacy_as_named(tables.legacy_sales_raw(spark, data_dir))
    return dimensions.fact_sales(lines, dimensions.dim_brand(lines), m.dim_channel, m.run_ts).drop("created_at")
