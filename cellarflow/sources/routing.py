"""Routing raw-area paths to the sales export or the channel lookup.

A path is a sales file when it ends in '.csv' (case-sensitive) and its lower-cased text
contains 'sales'; otherwise it is a lookup file when it ends in '.csv' and contains
'channel'; anything else (markers, partial uploads, PDFs, '.CSV') is ignored. In
single-file mode each kind uses only its greatest path in plain text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALES = "sales"
CHANNEL = "channel"
IGNORED = "ignored"


class RoutingError(FileNotFoundError):
    """A required kind of raw file is missing."""


def is_sales_path(path: Column) -> Column:
    return path.endswith(".csv") & F.lower(path).contains("sales")


def is_channel_path(path: Column) -> Column:
    return path.endswith(".csv") & F.lower(path).contains("channel") & ~F.lower(path).contains("sales")


def path_kind(path: Column) -> Column:
    return (F.when(is_sales_path(path), F.lit(SALES))
            .when(is_channel_path(path), F.lit(CHANNEL))
            .otherwise(F.lit(IGNORED)))


def route_paths(objects: DataFrame, path_col: str = "path") -> DataFrame:
    """Every object with its kind and whether it is the latest path of its kind.

    The latest path per kind comes from a grouped max over at most three kinds, so the
    lookup joined back is bounded by construction and broadcast.
    """
    kinds = objects.select(F.col(path_col).alias("path")).withColumn("kind", path_kind(F.col("path")))
    latest = (kinds.where(F.col("kind") != IGNORED)
              .groupBy("kind").agg(F.max("path").alias("latest_path")))
    return (kinds.join(F.broadcast(latest), "kind", "left")
            .select("path", "kind",
                    F.coalesce(F.col("path") == F.col("latest_path"), F.lit(False)).alias("is_latest")))


def routed_sales_lines(raw: DataFrame, file_col: str = "input_file") -> DataFrame:
    """Lines of every routed sales file (all files, not just the latest)."""
    return raw.where(is_sales_path(F.col(file_col)))


def lookup_versions(raw: DataFrame, file_col: str = "input_file") -> DataFrame:
    """Lines of every routed lookup file."""
    return raw.where(is_channel_path(F.col(file_col)))


def latest_lookup_lines(raw: DataFrame, file_col: str = "input_file") -> DataFrame:
    """Lines of the greatest routed lookup path only (the current lookup version).

    The lookup is a small, fixed-size table; the latest path is found with a global max
    and matched with a one-row broadcast.
    """
    routed = lookup_versions(raw, file_col)
    latest = routed.agg(F.max(file_col).alias("_latest"))
    return (routed.join(F.broadcast(latest), F.col(file_col) == F.col("_latest"), "inner")
            .drop("_latest"))
