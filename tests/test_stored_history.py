"""Declared keys, stored channel history and the stream of delivered files, on rows made up for the tests."""

import os
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellarflow import config
from cellarflow.operators.key_tests import check_keys
from cellarflow.plans import raw_area, reports
from cellarflow.plans.layers import Layers
from cellarflow.streaming import ingest
from tests.test_raw_area import FILES, WHOLE, delivered


def test_planted_key_faults(spark):
    tables = {"dim": spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string"), "fact": spark.createDataFrame([(1, "a"), (2, "x"), (3, "x"), (4, None)], "n int, dim_id string"),
              "none": spark.createDataFrame([], "id int")}
    found = check_keys(tables, {"dim": "id", "fact": "n", "none": "id"}, {"fact": {"dim_id": "dim"}}).collect()
    assert {(r.table_name, r.test): (r.n_rows, r.n_failing, r.passed) for r in found} == {
        ("dim", "not_null"): (4, 1, False), ("dim", "unique"): (4, 2, False), ("fact", "not_null"): (4, 0, True), ("fact", "unique"): (4, 0, True),
        ("fact", "foreign_key"): (4, 2, False), ("none", "not_null"): (0, 0, True), ("none", "unique"): (0, 0, True)}


def test_declared_keys_of_the_silver_tables(spark, sf0001):
    found = reports.catalog_key_tests(spark, sf0001).collect()
    assert len(found) == 17 and all(r.passed for r in found if r.test == "foreign_key" or r.column_name == "sale_id")


def test_new_lookup_versions_join_the_stored_history(spark, scratch_dir):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")

    def history(versions):
        write("channel_raw", [(c, g, "T", f"raw/channel_{v}.csv") for v, labels in versions.items() for c, g in labels.items()],
              "TRADE_CHNL_DESC string, TRADE_GROUP_DESC string, TRADE_TYPE_DESC string, input_file string")
        write("landing_objects", [(f"raw/channel_{v}.csv", 1, datetime(2020 + v, 1, 1), "x") for v in versions], "path string, size_bytes long, landed_at timestamp, content_md5 string")
        return sorted((r.channel, r.trade_group, r.valid_from.year, r.valid_to and r.valid_to.year) for r in reports.channel_scd2_history(spark, scratch_dir).collect())

    versions = {1: {"K": "G", "L": "G"}, 3: {"K": "H", "L": "G"}}
    assert history(versions) == [("K", "G", 2021, 2023), ("K", "H", 2023, None), ("L", "G", 2021, None)]
    assert spark.table("silver.channel_history_versions").count() == 2
    versions[4] = {"L": "G"}
    assert history(versions) == [("K", "G", 2021, 2023), ("K", "H", 2023, 2024), ("L", "G", 2021, None)]
    late = {1: versions[1], 2: {"K": "Z"}, 3: versions[3], 4: versions[4]}  # a version from before those already merged
    assert history(late) == [("K", "G", 2021, 2022), ("K", "H", 2023, 2024), ("K", "Z", 2022, 2023), ("L", "G", 2021, 2022), ("L", "G", 2023, None)]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_delivered_files_arrive_in_any_order(spark, scratch_dir, files_per_batch):
    landing = f"{scratch_dir}/landing"
    sink, progress = f"{scratch_dir}/sink", f"{scratch_dir}/progress"
    again = ("raw/whole_sales_resend.csv", WHOLE[1])
    for arriving in ([WHOLE, FILES[5]], [*FILES[:5]], [again, FILES[6]]):  # the stream is started anew for each
        delivered(spark, arriving).repartition(len(arriving), "path").write.mode("append").parquet(landing)
        ingest.stream_delivered_bronze(ingest.landed_files(spark, landing, files_per_batch), sink, progress)
    whole, _ = raw_area.bronze_from_files(delivered(spark, [*FILES, WHOLE, again]), config.run_time())
    expected = raw_area.with_columns(whole, raw_area.SALES_COLUMNS)
    assert Counter(map(tuple, ingest.read_sink(spark, sink).collect())) == Counter(map(tuple, expected.collect()))
    assert os.path.isdir(progress)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sales_by_group_then_and_now(spark, request, folder):
    folder = request.getfixturevalue(folder)
    history = defaultdict(list)
    for r in reports.channel_scd2_history(spark, folder).withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in ("valid_from", "valid_to")}).collect():
        history[r.channel].append(r)
    sums = defaultdict(lambda: [Decimal(0), 0])
    for r in Layers(spark, folder).sales_flagged.where("not DATE_DEFAULTED").collect():
        then = [h for h in history[r.TRADE_CHNL_DESC] if h.valid_from <= str(r.DATE) and (h.valid_to is None or h.valid_to > str(r.DATE))]
        now = [h.trade_group for h in history[r.TRADE_CHNL_DESC] if h.is_current]
        cell = sums[(r.DATE.year, max(then, key=lambda h: h.valid_from).trade_group if then else None, now[0] if now else None)]
        cell[0], cell[1] = cell[0] + r.USD_VOLUME, cell[1] + 1
    found = {(r.year, r.group_then, r.group_now): (r.total_sales_usd, r.n_lines) for r in reports.channel_regrouping_bridge(spark, folder).collect()}
    assert found == {k: (pytest.approx(float(total)), n) for k, (total, n) in sums.items()}
