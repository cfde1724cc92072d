"""Physical-plan properties that keep the jobs scalable."""

import pytest

from cellarflow.plans import  bronze, gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_cleaning_does_not_shuffle_and_pushes_routing_into_the_scan(spark, sf0001):
    plan = _plan(bronze.sales_bronze(spark, sf0001))
    assert "Exchange" not in plan
    assert "StringEndsWith(input_file,.csv)" in plan


def test_gold_reads_only_needed_raw_columns(spark, sf0001):
    plan = _plan(gold.sales_top3_tradegroups_by_region(spark, sf0001))
    assert "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<TRADE_CHNL_DESC:string,input_file:string>" in plan


@pytest.mark.parametrize("job", [gold.sales_top3_tradegroups_by_region, gold.lowest_brand_by_region, gold.sales_market_share_by_region, gold.distributor_portfolio_diversity])
def test_kpis_scan_the_sales_at_most_twice(spark, sf0001, job):
    result = job(spark, sf0001)
    result.collect()
    scans = [line for line in _plan(result).split("== Initial Plan ==")[0].splitlines() if "FileScan" in line and "sales_raw" in line]
    assert 1 <= len(scans) <= 2


def test_broadcast_only_within_the_checked_bound(spark):
    from cellarflow.operators import joins

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(joins.broadcast_if_bounded(small, max_rows=10), "k")
        not_hinted = big.join(joins.broadcast_if_bounded(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(not_hinted)
        assert hinted.count() == not_hinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
