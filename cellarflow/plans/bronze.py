"""Bronze-layer jobs: routing and cleaning of the raw exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellarflow.plans.layers import Layers
from cellarflow.sources import routing, tables


def route_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw-area object classified as sales, channel or ignored, with the file
    single-file mode would use for each kind."""
    return routing.route_paths(tables.landing_objects(spark, data_dir))


def sales_bronze(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The cleaned sales table built from every routed sales export line."""
    return Layers(spark, data_dir, run_ts).sales_bronze


def channel_bronze(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The cleaned current channel lookup; fails if no lookup file is routed."""
    m = Layers(spark, data_dir, run_ts)
    if m.lookup_lines.isEmpty():
        raise routing.RoutingError("no channel file is routed in the raw area")
    return m.channel_bronze


def harmonize_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy-layout sales lines in one bronze shape, with their layout."""
    from cellarflow.operators import cleaning

    legacy = cleaning.clean_legacy_sales(tables.legacy_sales_raw(spark, data_dir))
    return cleaning.harmonize_layouts(Layers(spark, data_dir).sales_bronze, legacy)
