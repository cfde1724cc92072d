"""Data-quality, text, lookup and ingest report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import config
from cellarflow.operators import cleaning, dimensions, files, key_tests, lookup, quality, sketches
from cellarflow.plans.layers import Layers
from cellarflow.sources import catalog, routing, tables


def _lines(m: Layers) -> DataFrame:
    return quality.tokenized_lines(m.sales_lines)


def parse_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw amount text decoded by the bronze money rule."""
    return quality.parse_money_values(_lines(Layers(spark, data_dir)))


def parse_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text decoded by the bronze date rule."""
    return quality.parse_date_values(_lines(Layers(spark, data_dir)))


def brand_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw brand name split into brand and flavor."""
    return quality.brand_name_split(Layers(spark, data_dir).sales_bronze)


def brand_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand-name spellings differing only in case, white space or accents."""
    return quality.brand_name_variants(Layers(spark, data_dir).sales_bronze)


def brand_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five brand-dimension members with their parsed names."""
    return quality.brand_preview(dimensions.brand_members(Layers(spark, data_dir).sales_bronze))


def brand_code_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand codes with several raw names and the fact rows they add."""
    return quality.brand_code_fanout_report(Layers(spark, data_dir).sales_bronze)


def unmatched_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales channel labels missing from the channel dimension."""
    m = Layers(spark, data_dir)
    return quality.unmatched_channel_report(m.sales_bronze, m.dim_channel)


def channel_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels the current lookup lists with more than one group or type."""
    return quality.channel_lookup_conflicts(Layers(spark, data_dir).channel_bronze)


def cleaning_audit_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What bronze cleaning did to the channel lookup."""
    return quality.cleaning_audit_channel(Layers(spark, data_dir).lookup_lines)


def cleaning_audit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What bronze cleaning did to the sales lines."""
    m = Layers(spark, data_dir)
    return quality.cleaning_audit_sales(_lines(m), m.sales_bronze)


def null_profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null profile of the sales before and after bronze cleaning."""
    m = Layers(spark, data_dir)
    raw = quality.null_profile(quality.raw_stage_lines(m.sales_lines), "raw")
    return raw.unionByName(quality.null_profile(m.sales_bronze, "bronze"))


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean amount in the bronze sales table and in the sales fact (the
    fact's figures come from bronze and the fact summary, without materializing the
    fan-out)."""
    m = Layers(spark, data_dir)
    return quality.measure_stats([("sales_bronze", m.sales_bronze)]).unionByName(
        quality.fact_measures_from_summary(m.sales_bronze, m.fact_summary))


def count_distinct_region_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null region keys in the sales fact."""
    return quality.count_distinct_region_keys(Layers(spark, data_dir).fact_summary)


def fact_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and orphan foreign keys of the sales fact."""
    m = Layers(spark, data_dir)
    return quality.fact_dimension_integrity(m.fact_summary, [
        ("brand_id", m.dim_brand), ("distributor_id", m.dim_distributor),
        ("channel_id", m.dim_channel), ("region_id", m.dim_region)], rows_col="n_rows")


def reconcile_bronze_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and amount reconciliation of bronze against the fan-out fact."""
    m = Layers(spark, data_dir)
    return quality.reconcile_bronze_fact(m.sales_bronze, m.fact_summary, rows_col="n_rows")


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed sales lines failing basic checks, with every reason."""
    m = Layers(spark, data_dir)
    return quality.quarantine_invalid_sales(_lines(m), m.dim_channel)


def header_normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw header is renamed; fails if renamed headers collide or vanish."""
    named = [(t, tables.read_table(spark, data_dir, t).columns)
             for t in (tables.SALES_RAW, tables.LEGACY_SALES_RAW, tables.CHANNEL_RAW)]
    rows = quality.header_report(named)
    return spark.createDataFrame(
        rows, "table_name string, source_column string, position bigint, normalized_column string")


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed sales file: lines, empties, amount, date range, arrival and digest."""
    m = Layers(spark, data_dir)
    return files.file_ingest_summary(_lines(m), m.sales_flagged, tables.landing_objects(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales files delivered more than once with identical content."""
    return files.resent_file_detection(tables.landing_objects(spark, data_dir), tables.sales_raw(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales file, lines dated more than 30 days before the file landed."""
    m = Layers(spark, data_dir)
    return files.late_arrivals_report(_lines(m), m.sales_flagged, tables.landing_objects(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales file, lines repeated within it and lines shared with other files."""
    return files.duplicate_line_report(Layers(spark, data_dir).sales_lines)


def hot_key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent values of each join or grouping key."""
    return files.hot_key_skew_report(Layers(spark, data_dir).sales_bronze,
                                     ["CE_BRAND_FLVR", "BTLR_ORG_LVL_C_DESC", "OUTLET_CD", "TRADE_CHNL_DESC"])


def approx_distinct_outlets_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct outlets per distributor (HyperLogLog++)."""
    return sketches.approx_distinct_outlets(Layers(spark, data_dir).sales_bronze)


def approx_amount_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per channel."""
    return sketches.approx_amount_quantiles(Layers(spark, data_dir).sales_bronze)


def approx_heavy_hitter_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand codes carrying at least one percent of all lines."""
    return sketches.heavy_hitter_codes(Layers(spark, data_dir).sales_bronze)


def _reduced_versions(spark: SparkSession, data_dir: str, m: Layers) -> DataFrame:
    versions = routing.lookup_versions(tables.channel_raw(spark, data_dir))
    return lookup.reduced_versions(versions, m.run_ts)


def lookup_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels added, removed or regrouped between the two latest lookup files."""
    m = Layers(spark, data_dir)
    return lookup.version_diff(_reduced_versions(spark, data_dir, m))


def channel_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each channel's group and type across lookup versions.

    The history is a stored table. Each run merges the versions that it lacks, in path order, and
    publishes it together with the list of merged versions. If a version arrives that belongs before
    merged ones, or the table was built from another folder, all versions are merged anew. There are
    as many versions as lookup files, so looping over them on the driver handles metadata only."""
    history_table, versions_table = "silver.channel_history", "silver.channel_history_versions"
    m = Layers(spark, data_dir)
    reduced = _reduced_versions(spark, data_dir, m)
    times = lookup.lookup_paths_with_times(tables.landing_objects(spark, data_dir), reduced)
    versions = [(r.version, r.landed_at) for r in times.orderBy("version").collect()]
    catalog.attach_published(spark)
    release, merged = catalog.Release(spark, data_dir, m.run_ts.isoformat()), []
    if history_table in release.before and release.before[history_table].source == data_dir:
        merged = [(r.version, r.landed_at) for r in release.table(versions_table).orderBy("version").collect()]
    if merged and merged == versions[:len(merged)]:
        history, versions = release.table(history_table), versions[len(merged):]
    else:
        history, merged = spark.createDataFrame([], lookup.HISTORY_SCHEMA), []
    if versions or not merged:
        config.ensure_checkpoint_dir(spark)
        for version, landed_at in versions:
            history = lookup.merge_version(history, reduced.where(F.col("version") == version).drop("version"), landed_at).checkpoint()
        release.write(history_table, history)
        release.write(versions_table, spark.createDataFrame(merged + versions, "version string, landed_at timestamp"))
        release.publish()
    return release.table(history_table)


def channel_regrouping_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by the channel group valid on the sale date against the present group, to reconcile reports from before and after a regrouping."""
    history = channel_scd2_history(spark, data_dir)
    return lookup.sales_by_group_then_and_now(Layers(spark, data_dir).sales_flagged, history, spark.conf.get("spark.sql.session.timeZone"))


def null_profile_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of nulls in every column of the current channel lookup, as delivered and as cleaned."""
    m = Layers(spark, data_dir)
    return quality.null_profile_channel(m.lookup_lines, m.channel_bronze)


def catalog_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver tables against the keys that the catalog declares for them. They are built from sales lines that are cleaned once and stored."""
    m = Layers(spark, data_dir)
    region = cleaning.region_column(m.sales_bronze.columns)
    m.sales_bronze = config.stored_once(m.sales_bronze.select("DATE", *cleaning.SALES_KEY_COLUMNS[1:], "BRAND_NM", "USD_VOLUME", *filter(None, [region])), "sales-lines")
    return key_tests.check_keys({
        "dim_brand": m.dim_brand, "dim_distributor": m.dim_distributor, "dim_region": m.dim_region, "dim_channel": m.dim_channel,
        "dim_date_daily": dimensions.dim_date_daily(m.sales_bronze), "fact_sale_ids": dimensions.fact_sale_ids(m.fact_sales_unique_keys)})


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many routed sales lines fail each validation check."""
    return quality.quarantine_reason_counts(quarantine_invalid_sales(spark, data_dir))
