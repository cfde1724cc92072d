"""Bronze straight from a raw file area: the delivered exports and lookups themselves.

Paths are routed to sales exports and lookup files, and the routed files are read with every column kept as text. By default every
routed sales file is read; `all_files=False` reads only the greatest sales path, as a single-file delivery would.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import config
from cellarflow.operators import cleaning
from cellarflow.sources import files as delivered
from cellarflow.sources import routing
from cellarflow.sources.routing import RoutingError


def routed_files(files: DataFrame, all_files: bool = True) -> tuple[DataFrame, DataFrame]:
    """(sales exports, the current lookup) of the delivered `files` (path, content); fails if either is missing."""
    is_sales, is_lookup = routing.is_sales_path(F.col("path")), routing.is_channel_path(F.col("path"))
    latest = files.agg(F.max(F.when(is_sales, F.col("path"))).alias("sales"), F.max(F.when(is_lookup, F.col("path"))).alias("lookup")).first()
    for kind in ("sales", "lookup"):
        if latest[kind] is None:
            raise RoutingError(f"no {kind} file is routed in the raw area")
    return files.where(is_sales if all_files else F.col("path") == latest.sales), files.where(F.col("path") == latest.lookup)


def bronze_from_files(files: DataFrame, run_ts: datetime | None = None, all_files: bool = True) -> tuple[DataFrame, DataFrame]:
    """(sales_bronze, channel_bronze) cleaned from delivered `files` (path, content), each read by its own header.

    Missing kinds of files and headers with empty or repeated names fail here, before anything is written. The sales table has every column that any export has.
    """
    run_ts = config.run_time(run_ts)
    exports, lookup = routed_files(files, all_files)
    lines = sales_lines(exports)
    channels = lookup_lines(lookup)
    return (cleaning.clean_sales(lines, run_ts, source_label="raw_area", amount_col=delivered.AMOUNT),
            cleaning.clean_channel(channels, run_ts, source_label="raw_area"))


def sales_lines(exports: DataFrame) -> DataFrame:
    """The lines of sales exports as text, in all columns that any export has, and those that later layers need."""
    names = {*delivered.column_names(exports, delivered.SALES_EXPORT), *cleaning.SALES_KEY_COLUMNS, "BRAND_NM"}
    return delivered.delivered_lines(exports, delivered.SALES_EXPORT, sorted(names))


def lookup_lines(lookup: DataFrame) -> DataFrame:
    """The lines of a lookup file as text."""
    names = delivered.column_names(lookup, delivered.CHANNEL_LOOKUP)
    return delivered.delivered_lines(lookup, delivered.CHANNEL_LOOKUP, names).drop(delivered.AMOUNT)


def bronze_from_raw_area(spark: SparkSession, root: str, run_ts: datetime | None = None, all_files: bool = True) -> tuple[DataFrame, DataFrame]:
    """(sales_bronze, channel_bronze) cleaned from the files below a folder."""
    return bronze_from_files(delivered.delivered_files(spark, root), run_ts, all_files)


SALES_COLUMNS = ["DATE", "CE_BRAND_FLVR", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC", "PKG_CAT_DESC", "REGION", "USD_VOLUME", "INPUT_FILE"]


def with_columns(frame: DataFrame, names: list[str]) -> DataFrame:
    """The named columns, as null texts where the table lacks them."""
    return frame.select(*(F.col(n) if n in frame.columns else F.lit(None).cast("string").alias(n) for n in names))


def raw_area_bronze(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Both bronze tables, row by row, from the delivered files that a table of stored objects holds."""
    sales, channel = bronze_from_files(spark.read.parquet(f"{data_dir}/raw_area_files.parquet"), run_ts)
    named = lambda frame, name: frame.select(F.lit(name).alias("table_name"), "*")
    return named(with_columns(sales, SALES_COLUMNS), "sales_bronze").unionByName(
        named(channel.select(*cleaning.LOOKUP_COLUMNS), "channel_bronze"), allowMissingColumns=True)
