from collections import Counter

import pytest

from pyspark.sql import functions as F

from cellarflow.plans import gold, incremental
from cellarflow.plans.layers import Layers
from cellarflow.sources import tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_bronze_load_skips_resends_whatever_the_batches(spark, request, folder, scratch_dir):
    data = request.getfixturevalue(folder)
    loader = incremental.BronzeLoader(spark, data, scratch_dir + "/bronze", 2, Layers(spark, data).run_ts)
    loader.run(max_batches=1)
    loader.run()
    got = loader.bronze()
    skipped = loader.ledger().where(F.col("status") == "skipped").select("path")
    want = (Layers(spark, data).sales_bronze.join(skipped.withColumnRenamed("path", "INPUT_FILE"), "INPUT_FILE", "left_anti")
            .select(*incremental.BRONZE_COLUMNS))
    assert _rows(got) == _rows(want)
    at_once = incremental.incremental_bronze_load(spark, data, batch_size=100)
    assert _rows(at_once) == _rows(got)


class Stop(Exception):
    """Stands for a run that ends after a batch's output, before its ledger entry."""


def _stop(*_):
    raise Stop


@pytest.mark.parametrize("kind", ["bronze", "brands", "months"])
def test_restart_with_other_batch_size_neither_doubles_nor_loses(spark, sf0001, scratch_dir, kind, monkeypatch):
    m = Layers(spark, sf0001)
    make = {"bronze": lambda *a: incremental.BronzeLoader(*a), "brands": lambda *a: incremental.BrandUpsert(*a),
            "months": lambda *a: incremental.BrandMonthRefresh(*a, m.channel_bronze)}[kind]
    read = {"bronze": lambda j: j.bronze(), "brands": lambda j: j.dim(), "months": lambda j: j.table()}[kind]
    stopped = make(spark, sf0001, scratch_dir + "/state", 3, m.run_ts)
    stopped.run(max_batches=1)
    before = _rows(read(stopped))
    monkeypatch.setattr(stopped, "record", _stop)
    with pytest.raises(Stop):
        stopped.run()
    assert _rows(read(stopped)) == before
    again = make(spark, sf0001, scratch_dir + "/state", 2, m.run_ts)
    again.run(max_batches=1)
    make(spark, sf0001, scratch_dir + "/state", 100, m.run_ts).run()
    whole = make(spark, sf0001, scratch_dir + "/whole", 100, m.run_ts)
    whole.run()
    assert _rows(read(again)) == _rows(read(whole)) != before


def test_only_absent_state_counts_as_empty(spark, scratch_dir):
    assert tables.stored_or_empty(spark, scratch_dir + "/none", "a int").count() == 0
    with open(scratch_dir + "/broken.parquet", "w") as file:
        file.write("not Parquet; made up for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        tables.stored_or_empty(spark, scratch_dir + "/broken.parquet", "a int").count()


def test_brand_upsert_equals_dimension_with_first_files(spark, sf0001):
    got = incremental.dim_brand_upsert(spark, sf0001, batch_size=3)
    dim = Layers(spark, sf0001).dim_brand
    assert _rows(got.select("brand_id", "CE_BRAND_FLVR", "brand", "flavor")) == _rows(dim)
    assert got.where(F.col("first_seen_file").isNull()).count() == 0


def test_brand_month_refresh_equals_full_recompute(spark, sf0001):
    got = incremental.incremental_brand_month_refresh(spark, sf0001, batch_size=3)
    want = gold.sales_by_brand_month(spark, sf0001)
    assert _rows(got) == _rows(want.select("brand_name", "year", "month", "total_sales_usd"))


def test_batches_grow_with_what_is_loaded(spark, sf0001, scratch_dir):
    job = incremental.BronzeLoader(spark, sf0001, scratch_dir + "/growing", 1, Layers(spark, sf0001).run_ts)
    job.run(max_batches=3)
    assert [r["count"] for r in job.ledger().groupBy("batch").count().orderBy("batch").collect()] == [1, 1, 2]
