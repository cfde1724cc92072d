import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellarflow.plans import jobs
from cellarflow.plans.layers import Layers

RUN = datetime(2024, 3, 4, 5, 6, 7)


def test_daily_refresh_stores_every_table_and_reruns_cleanly(spark, sf0001):
    first = {(r.layer, r.table_name): r.rows_stored for r in jobs.daily_refresh_all_layers(spark, sf0001, RUN).collect()}
    assert len(first) == 11
    m = Layers(spark, sf0001, RUN)
    assert first[("bronze", "sales_bronze")] == m.sales_bronze.count()
    assert first[("silver", "fact_sales")] == m.fact_sales.count()
    again = {(r.layer, r.table_name): r.rows_stored for r in jobs.daily_refresh_all_layers(spark, sf0001, RUN).collect()}
    assert again == first
    stored = spark.table("bronze.sales_bronze")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, m.sales_bronze.collect()))
    gold = spark.table("gold.sales_by_brand_month")
    assert gold.count() == first[("gold", "sales_by_brand_month")]


def test_gold_alone_builds_missing_layers(spark, sf0001):
    for db in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    out = {r.table_name: r.rows_stored for r in jobs.run_gold(spark, sf0001, RUN).collect()}
    assert set(out) == {f"gold.{t}" for t in jobs.GOLD_TABLES}
    assert spark.catalog.tableExists("silver.fact_sales")


def test_bronze_fails_before_writing_without_a_lookup(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "data")
    for name in ("sales_raw", "channel_raw"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    landing = spark.read.parquet(os.path.join(sf0001, "landing_objects.parquet"))
    landing.where(~F.lower("path").contains("channel")).write.parquet(os.path.join(folder, "landing_objects.parquet"))
    with pytest.raises(jobs.RoutingError):
        jobs.run_bronze(spark, folder, RUN, database="bronze_missing_lookup")
    assert not spark.catalog.tableExists("bronze_missing_lookup.sales_bronze")


def test_stored_fact_keys_come_from_the_dimensions(spark, sf0001):
    jobs.daily_refresh_all_layers(spark, sf0001, RUN)
    stored = spark.table("silver.fact_sales").drop("created_at")
    m = Layers(spark, sf0001, RUN)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, m.fact_sales.drop("created_at").collect()))
    log = spark.table("quality.fact_measures").first()
    assert log.n_region_keys == m.fact_sales.select("region_id").distinct().count()


def test_stored_gold_equals_in_memory_gold(spark, sf0001):
    from cellarflow.plans import gold

    jobs.daily_refresh_all_layers(spark, sf0001, RUN)
    for name in jobs.GOLD_TABLES:
        stored = spark.table(f"gold.{name}")
        in_memory = getattr(gold, name)(spark, sf0001)
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, in_memory.select(*stored.columns).collect())), name


def test_quarantine_job_splits_every_line_once(spark, sf0001):
    from cellarflow.plans import reports

    out = {r.table_name: r.rows_stored for r in jobs.run_quarantine(spark, sf0001, RUN).collect()}
    bronze_rows = Layers(spark, sf0001, RUN).sales_bronze.count()
    assert out["quality.sales_quarantine"] + out["bronze.sales_valid"] == bronze_rows
    want = {r.reason: r.n_lines for r in reports.quarantine_reason_counts(spark, sf0001).collect()}
    got = {r.reason: r.n_lines for r in spark.table("quality.quarantine_reason_counts").collect()}
    assert got == want
    valid = spark.table("bronze.sales_valid")
    assert valid.where("DATE = TIMESTAMP_NTZ'2000-01-01 00:00:00' OR CE_BRAND_FLVR = 'UNKNOWN'").count() == 0
