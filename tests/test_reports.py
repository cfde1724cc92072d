import pytest
from pyspark.sql import functions as F

from cellarflow.plans import reports
from cellarflow.plans import sql_reference as ref
from tests.helpers import assert_matches_sql, duck

CASES = [
    (reports.parse_money_values, ref.PARSE_MONEY_VALUES_SQL, ()),
    (reports.parse_date_values, ref.PARSE_DATE_VALUES_SQL, ()),
    (reports.brand_name_split, ref.BRAND_NAME_SPLIT_SQL, ()),
    (reports.brand_name_variants, ref.BRAND_NAME_VARIANTS_SQL, ()),
    (reports.brand_preview, ref.BRAND_PREVIEW_SQL, ()),
    (reports.brand_code_fanout_report, ref.BRAND_CODE_FANOUT_REPORT_SQL, ()),
    (reports.unmatched_channel_report, ref.UNMATCHED_CHANNEL_REPORT_SQL, ()),
    (reports.channel_lookup_conflicts, ref.CHANNEL_LOOKUP_CONFLICTS_SQL, ()),
    (reports.cleaning_audit_channel, ref.CLEANING_AUDIT_CHANNEL_SQL, ()),
    (reports.cleaning_audit_sales, ref.CLEANING_AUDIT_SALES_SQL, ()),
    (reports.null_profile_sales, ref.NULL_PROFILE_SALES_SQL, ()),
    (reports.measure_stats, ref.MEASURE_STATS_SQL, ()),
    (reports.count_distinct_region_keys, ref.COUNT_DISTINCT_REGION_KEYS_SQL, ()),
    (reports.fact_dimension_integrity, ref.FACT_DIMENSION_INTEGRITY_SQL, ()),
    (reports.reconcile_bronze_fact, ref.RECONCILE_BRONZE_FACT_SQL, ()),
    (reports.quarantine_invalid_sales, ref.QUARANTINE_INVALID_SALES_SQL, ()),
    (reports.quarantine_reason_counts, ref.QUARANTINE_REASON_COUNTS_SQL, ()),
    (reports.file_ingest_summary, ref.FILE_INGEST_SUMMARY_SQL, ()),
    (reports.resent_file_detection, ref.RESENT_FILE_DETECTION_SQL, ()),
    (reports.late_arrivals_report, ref.LATE_ARRIVALS_REPORT_SQL, ()),
    (reports.duplicate_line_report, ref.DUPLICATE_LINE_REPORT_SQL, ()),
    (reports.hot_key_skew_report, ref.HOT_KEY_SKEW_REPORT_SQL, ()),
    (reports.lookup_version_diff, ref.LOOKUP_VERSION_DIFF_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, job, sql, drop):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, drop)


def test_approx_outlets_within_five_percent(spark, sf001):
    got = {r.distributor: r.n_outlets for r in reports.approx_distinct_outlets_by_distributor(spark, sf001).collect()}
    _, exact = duck(f"{ref.WITH_STAR} SELECT BTLR_ORG_LVL_C_DESC, count(DISTINCT OUTLET_CD) FROM sales_bronze GROUP BY 1", sf001)
    assert len(got) == len(exact)
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.channel: r for r in reports.approx_amount_quantiles_by_channel(spark, sf001).collect()}
    _, rows = duck(f"{ref.WITH_STAR} SELECT TRADE_CHNL_DESC, list(USD_VOLUME::DOUBLE ORDER BY USD_VOLUME) FROM sales_bronze GROUP BY 1", sf001)
    for channel, values in rows:
        r = got[channel]
        n = len(values)
        assert r.n_lines == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_cover_every_frequent_code(spark, sf001):
    got = {r.CE_BRAND_FLVR: r.est_lines for r in reports.approx_heavy_hitter_brands(spark, sf001).collect()}
    _, rows = duck(f"{ref.WITH_STAR} SELECT CE_BRAND_FLVR, count(*), (SELECT count(*) FROM sales_bronze) FROM sales_bronze GROUP BY 1", sf001)
    for code, c, n in rows:
        if c >= 0.01 * n:
            assert code in got and abs(got[code] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert code not in got


def test_header_report_lists_every_column(spark, sf001):
    rows = reports.header_normalization_report(spark, sf001).collect()
    assert {(r.table_name, r.source_column): r.normalized_column for r in rows}[("sales_raw", "input_file")] == "INPUT_FILE"
    assert len(rows) == 12 + 8 + 4


def test_scd2_merge_matches_whole_history(spark, sf001):
    from collections import Counter

    from cellarflow.operators import lookup
    from cellarflow.plans.layers import Layers
    from cellarflow.sources import routing, tables

    merged = reports.channel_scd2_history(spark, sf001)
    versions = lookup.reduced_versions(routing.lookup_versions(tables.channel_raw(spark, sf001)),
                                       Layers(spark, sf001).run_ts)
    times = lookup.lookup_paths_with_times(tables.landing_objects(spark, sf001), versions)
    whole = lookup.scd2_history(versions, times)
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, whole.select(*merged.columns).collect()))
    latest = versions.agg(F.max("version")).first()[0]
    assert merged.where("is_current").count() == versions.where(F.col("version") == latest).count()


def test_scd2_label_absent_then_back_starts_new_row(spark):
    from datetime import datetime as dt

    from cellarflow.operators import lookup

    # Made-up lookup versions: K disappears in v2 and comes back in v3.
    v1 = spark.createDataFrame([("K", "G", "T"), ("L", "G", "T")], "channel string, trade_group string, trade_type string")
    v2 = spark.createDataFrame([("L", "G2", "T")], "channel string, trade_group string, trade_type string")
    h = spark.createDataFrame([], lookup.HISTORY_SCHEMA)
    for v, t in [(v1, dt(2021, 1, 1)), (v2, dt(2022, 1, 1)), (v1, dt(2023, 1, 1))]:
        h = lookup.merge_version(h, v, t)
    rows = sorted((r.channel, r.trade_group, r.valid_from.year, r.valid_to.year if r.valid_to else None)
                  for r in h.collect())
    assert rows == [("K", "G", 2021, 2022), ("K", "G", 2023, None), ("L", "G", 2021, 2022),
                    ("L", "G", 2023, None), ("L", "G2", 2022, 2023)]
