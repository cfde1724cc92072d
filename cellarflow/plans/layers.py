"""All layers of the lakehouse as lazily built DataFrames over one data folder.

Nothing is computed until a result is written or collected; every property is a plan
Catalyst optimizes as a whole (pruning the raw columns each result needs, pushing the
routing filters into the scan).
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellarflow import config
from cellarflow.operators import cleaning, dimensions
from cellarflow.sources import routing, tables


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, run_ts: datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = config.run_time(run_ts)

    # raw -----------------------------------------------------------------
    @cached_property
    def sales_lines(self) -> DataFrame:
        """Lines of every routed sales file, as stored in the raw table."""
        return routing.routed_sales_lines(tables.sales_raw(self.spark, self.data_dir))

    @cached_property
    def lookup_lines(self) -> DataFrame:
        """Lines of the current (latest routed) lookup file."""
        return routing.latest_lookup_lines(tables.channel_raw(self.spark, self.data_dir))

    # bronze --------------------------------------------------------------
    @cached_property
    def sales_bronze(self) -> DataFrame:
        return cleaning.clean_sales(self.sales_lines, self.run_ts)

    @cached_property
    def sales_flagged(self) -> DataFrame:
        """Bronze sales plus DATE_DEFAULTED and AMOUNT_INVALID audit flags."""
        return cleaning.clean_sales(self.sales_lines, self.run_ts, with_flags=True)

    @cached_property
    def channel_bronze(self) -> DataFrame:
        return cleaning.clean_channel(self.lookup_lines, self.run_ts)

    # silver --------------------------------------------------------------
    @cached_property
    def dim_brand(self) -> DataFrame:
        return dimensions.dim_brand(self.sales_bronze)

    @cached_property
    def dim_distributor(self) -> DataFrame:
        return dimensions.dim_distributor(self.sales_bronze)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dimensions.dim_region(self.sales_bronze)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return dimensions.dim_channel(self.channel_bronze)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.sales_bronze)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return dimensions.fact_sales(self.sales_bronze, self.dim_brand, self.dim_channel, self.run_ts)

    @cached_property
    def fact_summary(self) -> DataFrame:
        """fact_sales summed to (brand, distributor, channel, region, month); what the
        gold KPIs aggregate, since they only ever sum fact rows."""
        return dimensions.fact_monthly_summary(self.sales_bronze, self.dim_brand, self.dim_channel,
                                               one_row_per_cell=False)

    @cached_property
    def fact_sales_unique_keys(self) -> DataFrame:
        return dimensions.fact_sales(self.sales_bronze, None, self.dim_channel, self.run_ts,
                                     unique_keys=True)
