"""The layer jobs: bronze, silver and gold, each replacing its stored tables whole.

Each job returns one row per table it wrote with the stored row count. A job whose input
tables are missing, or were built from another data folder, first builds those too, so every
job can be started on its own and reruns are always safe. All tables
of a job are published together once the last one is written. Jobs read what they stored from
their own run, whatever other runs publish meanwhile.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import config
from cellarflow.operators import cleaning, dimensions, kpis, quality
from cellarflow.plans import bronze, raw_area
from cellarflow.plans.layers import Layers
from cellarflow.sources import catalog, files, routing, tables
from cellarflow.sources.catalog import Release
from cellarflow.sources.routing import RoutingError

BRONZE_TABLES = ["sales_bronze", "channel_bronze"]
SILVER_TABLES = ["dim_brand", "dim_distributor", "dim_region", "dim_channel", "dim_date", "fact_sales"]
GOLD_TABLES = ["sales_top3_tradegroups_by_region", "sales_by_brand_month", "lowest_brand_by_region"]


def _result(spark: SparkSession, rows: list[tuple[str, int]], run_ts: datetime | None) -> DataFrame:
    if run_ts is None:
        return spark.createDataFrame(rows, "table_name string, rows_stored bigint")
    return spark.createDataFrame([(t, n, run_ts) for t, n in rows],
                                 "table_name string, rows_stored bigint, run_ts timestamp")


def _stored(counts: dict[str, int], database: str, names: list[str]) -> list[tuple[str, int]]:
    return [(f"{database}.{name}", counts[f"{database}.{name}"]) for name in names]


def write_bronze(release: Release, sales_lines: DataFrame, lookup_lines: DataFrame, run_ts: datetime,
                 database: str = "bronze", quality_database: str = "quality", **reading) -> None:
    """Clean lines as delivered into both bronze tables, and profile their nulls before and after.

    The raw nulls are counted while the lines are cleaned. `reading` goes to the cleaning of sales."""
    raw_sales, raw_lookup = quality.ObservedNulls(sales_lines, files.AMOUNT), quality.ObservedNulls(lookup_lines)
    sales = release.write(f"{database}.sales_bronze", cleaning.clean_sales(raw_sales.rows, run_ts, **reading))
    channel = release.write(f"{database}.channel_bronze", cleaning.clean_channel(raw_lookup.rows, run_ts))
    for name, raw, stored, all_columns in (("sales", raw_sales, sales, False), ("channel", raw_lookup, channel, True)):
        profile = raw.profile(release.spark, "raw", all_columns).unionByName(quality.null_profile(stored, "bronze", all_columns))
        release.write(f"{quality_database}.{name}_null_profile", profile)


def check_routes(spark: SparkSession, data_dir: str) -> None:
    """Fail unless the raw area has a sales export and a lookup."""
    routes = routing.route_paths(tables.landing_objects(spark, data_dir))
    kinds = {r.kind for r in routes.where(F.col("kind") != routing.IGNORED).select("kind").distinct().collect()}
    for kind in (routing.SALES, routing.CHANNEL):
        if kind not in kinds:
            raise RoutingError(f"no {kind} file is routed in the raw area")


def _bronze(release: Release, data_dir: str, run_ts: datetime, database: str, quality_database: str) -> None:
    check_routes(release.spark, data_dir)
    m = Layers(release.spark, data_dir, run_ts)
    write_bronze(release, m.sales_lines, m.lookup_lines, run_ts, database, quality_database)
    audit = quality.cleaning_audit_sales(quality.tokenized_lines(m.sales_lines), release.table(f"{database}.sales_bronze"))
    release.write(f"{quality_database}.sales_cleaning_audit", audit)


def run_bronze(spark: SparkSession, data_dir: str, run_ts: datetime | None = None,
               database: str = "bronze", quality_database: str = "quality") -> DataFrame:
    """Route the raw files, clean sales and lookup, replace both bronze tables, and store
    their null profiles and the cleaning audit of the sales next to them."""
    run_ts = config.run_time(run_ts)
    release = Release(spark, data_dir, run_ts.isoformat())
    _bronze(release, data_dir, run_ts, database, quality_database)
    return _result(spark, _stored(release.publish(), database, BRONZE_TABLES), run_ts)


def _current(release: Release, database: str, names: list[str]) -> bool:
    """Whether all tables of a layer were stored, from the same data folder, when the run began."""
    catalog.attach_published(release.spark)
    stored = [release.before.get(f"{database}.{name}") for name in names]
    return all(entry is not None and entry.source == release.source for entry in stored)


def write_silver(release: Release, run_ts: datetime, bronze_db: str = "bronze", database: str = "silver", quality_database: str = "quality") -> None:
    """Build the five dimensions and the fact from the bronze tables.

    Dimensions are written first and read back, so the fact looks its keys up in stored,
    countable tables (each broadcast only after a row-count check). The fact's amount
    range, mean and distinct region keys are stored as `quality.fact_measures`."""
    sales, channel = release.table(f"{bronze_db}.sales_bronze"), release.table(f"{bronze_db}.channel_bronze")
    build = {"dim_brand": (dimensions.dim_brand, sales), "dim_distributor": (dimensions.dim_distributor, sales), "dim_region": (dimensions.dim_region, sales),
             "dim_channel": (dimensions.dim_channel, channel), "dim_date": (dimensions.dim_date, sales)}
    dims = {name: release.write(f"{database}.{name}", make(rows)) for name, (make, rows) in build.items()}
    fact = release.write(f"{database}.fact_sales", dimensions.fact_sales(
        sales, dims["dim_brand"], dims["dim_channel"], run_ts, dim_distributor_df=dims["dim_distributor"], dim_region_df=dims["dim_region"]))
    release.write(f"{quality_database}.fact_measures", fact_measure_log(fact))


def run_silver(spark: SparkSession, data_dir: str, run_ts: datetime | None = None,
               bronze_db: str = "bronze", database: str = "silver", quality_database: str = "quality") -> DataFrame:
    """Replace the dimensions and the fact from the stored bronze tables."""
    run_ts = config.run_time(run_ts)
    release = Release(spark, data_dir, run_ts.isoformat())
    if not _current(release, bronze_db, BRONZE_TABLES):
        _bronze(release, data_dir, run_ts, bronze_db, "quality")
    write_silver(release, run_ts, bronze_db, database, quality_database)
    return _result(spark, _stored(release.publish(), database, SILVER_TABLES), run_ts)


def fact_measure_log(fact: DataFrame) -> DataFrame:
    """Amount min, max and mean and the distinct region keys of the stored fact."""
    return fact.agg(F.min("USD_VOLUME").cast("double").alias("min_usd"), F.max("USD_VOLUME").cast("double").alias("max_usd"),
                    F.avg("USD_VOLUME").cast("double").alias("mean_usd"),
                    F.count_distinct("region_id").alias("n_region_keys"))


def write_gold(release: Release, silver_db: str = "silver", database: str = "gold") -> None:
    """Build the three KPI tables from the star schema (never reading the region or date dimensions)."""
    fact, brand, distributor, channel = (release.table(f"{silver_db}.{n}") for n in ("fact_sales", "dim_brand", "dim_distributor", "dim_channel"))
    release.write(f"{database}.sales_top3_tradegroups_by_region", kpis.top_channels_per_distributor(fact, distributor, channel))
    release.write(f"{database}.sales_by_brand_month", kpis.sales_by_brand_month(fact, brand))
    release.write(f"{database}.lowest_brand_by_region", kpis.lowest_brand_per_distributor(fact, brand, distributor))


def run_gold(spark: SparkSession, data_dir: str, run_ts: datetime | None = None,
             silver_db: str = "silver", database: str = "gold", bronze_db: str = "bronze") -> DataFrame:
    """Replace the three KPI tables from the stored star schema."""
    run_ts = config.run_time(run_ts)
    release = Release(spark, data_dir, run_ts.isoformat())
    if not _current(release, silver_db, SILVER_TABLES):
        if not _current(release, bronze_db, BRONZE_TABLES):
            _bronze(release, data_dir, run_ts, bronze_db, "quality")
        write_silver(release, run_ts, bronze_db, silver_db)
    write_gold(release, silver_db, database)
    return _result(spark, _stored(release.publish(), database, GOLD_TABLES), None)


def refresh_all_layers(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> tuple[Release, dict[str, int]]:
    """Write and publish all three layers; returns the run with its tables, and their row counts."""
    run_ts = config.run_time(run_ts)
    release = Release(spark, data_dir, run_ts.isoformat())
    _bronze(release, data_dir, run_ts, "bronze", "quality")
    write_silver(release, run_ts)
    write_gold(release)
    return release, release.publish()


def daily_refresh_all_layers(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Bronze, silver and gold in order with one run time, published together at the end: a
    run that stops part-way leaves the last complete set, and is repaired by a rerun."""
    return _layers(spark, refresh_all_layers(spark, data_dir, run_ts)[1])


def _layers(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(layer, name, counts[f"{layer}.{name}"]) for layer, names in (("bronze", BRONZE_TABLES), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES)) for name in names]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_stored bigint")


def store_files(spark: SparkSession, delivered: DataFrame, source: str, run_ts: datetime | None = None) -> tuple[Release, dict[str, int]]:
    """As `refresh_from_files`; returns the run with its tables, and their row counts."""
    run_ts = config.run_time(run_ts)
    exports, lookup = raw_area.routed_files(delivered)
    sales_lines, lookup_lines = raw_area.sales_lines(exports), raw_area.lookup_lines(lookup)
    release = Release(spark, source, run_ts.isoformat())
    write_bronze(release, sales_lines, lookup_lines, run_ts, amount_col=files.AMOUNT, source_label="raw_area")
    write_silver(release, run_ts)
    write_gold(release)
    return release, release.publish()


def refresh_from_files(spark: SparkSession, delivered: DataFrame, source: str, run_ts: datetime | None = None) -> DataFrame:
    """All three layers from delivered files (path, content), published together at the end; returns the stored row counts.

    `source` names where the files come from. Missing kinds of files and unusable headers fail before anything is written.
    """
    return _layers(spark, store_files(spark, delivered, source, run_ts)[1])


def raw_area_refresh(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The three gold tables, as read back from storage after a refresh from the delivered files of a data folder."""
    release, _ = store_files(spark, spark.read.parquet(f"{data_dir}/raw_area_files.parquet"), f"{data_dir}/raw_area_files.parquet", run_ts)
    columns = "region string, trade_group string, brand_name string, year bigint, month bigint, total_sales_usd double"
    return reduce(DataFrame.unionByName, [in_columns(release.table(f"gold.{name}"), columns).select(F.lit(name).alias("table_name"), "*") for name in GOLD_TABLES])


def run_quarantine(spark: SparkSession, data_dir: str, run_ts: datetime | None = None,
                   database: str = "quality", bronze_db: str = "bronze") -> DataFrame:
    """Validate the routed sales lines: store failing lines with every reason in
    `quality.sales_quarantine`, let the valid lines continue, cleaned, into
    `bronze.sales_valid`, and store the lines per reason in
    `quality.quarantine_reason_counts` (computed from the stored quarantine table)."""
    run_ts = config.run_time(run_ts)
    return _result(spark, [*store_quarantine(spark, data_dir, run_ts, database, bronze_db)[1].items()], run_ts)


def store_quarantine(spark: SparkSession, data_dir: str, run_ts: datetime | None = None,
                     database: str = "quality", bronze_db: str = "bronze") -> tuple[Release, dict[str, int]]:
    """As `run_quarantine`; returns the run with its tables, and their row counts."""
    m = Layers(spark, data_dir, run_ts)
    release = Release(spark, data_dir, m.run_ts.isoformat())
    checked = quality.with_reasons(quality.tokenized_lines(m.sales_lines), m.dim_channel)
    failing = checked.where(F.size("reasons") > 0).select(*quality.QUARANTINE_COLUMNS, "reasons")
    stored = release.write(f"{database}.sales_quarantine", failing)
    valid = checked.where(F.size("reasons") == 0).drop("reasons", quality.EMPTY)
    release.write(f"{bronze_db}.sales_valid", cleaning.clean_sales(valid, m.run_ts, file_col="INPUT_FILE"))
    release.write(f"{database}.quarantine_reason_counts", quality.quarantine_reason_counts(stored))
    return release, release.publish()


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines that fail basic checks, with every reason, after the quarantine job has let the valid ones continue."""
    release, _ = store_quarantine(spark, data_dir)
    return release.table("quality.sales_quarantine")


def harmonize_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the bronze table that holds the sales of both export layouts, and return it."""
    release = Release(spark, data_dir, config.run_time().isoformat())
    release.write("bronze.sales_harmonized", bronze.harmonize_legacy_exports(spark, data_dir))
    release.publish()
    return release.table("bronze.sales_harmonized")


STORED_COLUMNS = (
    "DATE timestamp_ntz, INVOICE_NO string, CE_BRAND_FLVR string, BRAND_NM string, BTLR_ORG_LVL_C_DESC string, OUTLET_CD string, TRADE_CHNL_DESC string, "
    "PKG_CAT_DESC string, UNITS string, VOLUME string, REGION string, INPUT_FILE string, USD_VOLUME decimal(18;4), LOADED_AT timestamp, SOURCE_FILE string, "
    "TRADE_GROUP_DESC string, TRADE_TYPE_DESC string, brand_id string, brand string, flavor string, distributor_id string, region_id string, region_name string, "
    "region_code string, channel_id string, year bigint, month bigint, month_name string, week bigint, weekday string, created_at timestamp, trade_group string, "
    "brand_name string, total_sales_usd double")


def in_columns(table: DataFrame, columns: str) -> DataFrame:
    """The table's values under the given names and types, whatever the case of its own names; null where it lacks a column."""
    own = {c.lower(): c for c in table.columns}
    wanted = [c.replace(";", ",").split() for c in columns.split(", ")]
    return table.select(*((F.col(own[name.lower()]) if name.lower() in own else F.lit(None)).cast(kind).alias(name) for name, kind in wanted))


def stored_layer_tables(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Every row of the bronze, silver and gold tables as read back from storage after a refresh, in one shape."""
    release, _ = refresh_all_layers(spark, data_dir, run_ts)
    layers = (("bronze", BRONZE_TABLES), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES))
    parts = [in_columns(release.table(f"{layer}.{name}"), STORED_COLUMNS).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
             for layer, names in layers for name in names]
    return reduce(DataFrame.unionByName, parts)
