from datetime import datetime

import pytest

from cellarflow.plans import bronze, gold, silver
from cellarflow.plans import sql_reference as ref
from tests.helpers import assert_matches_sql

RUN = datetime(2024, 1, 2, 3, 4, 5)

CASES = [
    (lambda s, d: bronze.sales_bronze(s, d, RUN), ref.SALES_BRONZE_SQL, ("LOADED_AT",)),
    (lambda s, d: bronze.channel_bronze(s, d, RUN), ref.CHANNEL_BRONZE_SQL, ("LOADED_AT",)),
    (bronze.route_raw_files, ref.ROUTE_RAW_FILES_SQL, ()),
    (silver.dim_brand, ref.DIM_BRAND_SQL, ()),
    (silver.dim_distributor, ref.DIM_DISTRIBUTOR_SQL, ()),
    (silver.dim_region, ref.DIM_REGION_SQL, ()),
    (silver.dim_channel, ref.DIM_CHANNEL_SQL, ()),
    (silver.dim_date, ref.DIM_DATE_SQL, ()),
    (silver.dim_date_daily, ref.DIM_DATE_DAILY_SQL, ()),
    (lambda s, d: silver.fact_sales(s, d, RUN), ref.FACT_SALES_SQL, ("created_at",)),
    (lambda s, d: silver.fact_sales_unique_keys(s, d, RUN), ref.FACT_SALES_UNIQUE_KEYS_SQL, ("created_at",)),
    (silver.fact_monthly_summary, ref.FACT_MONTHLY_SUMMARY_SQL, ()),
    (gold.sales_top3_tradegroups_by_region, ref.SALES_TOP3_TRADEGROUPS_BY_REGION_SQL, ()),
    (gold.sales_by_brand_month, ref.SALES_BY_BRAND_MONTH_SQL, ()),
    (gold.lowest_brand_by_region, ref.LOWEST_BRAND_BY_REGION_SQL, ()),
    (gold.sales_market_share_by_region, ref.SALES_MARKET_SHARE_BY_REGION_SQL, ()),
    (gold.sales_growth_monthly_by_brand, ref.SALES_GROWTH_MONTHLY_BY_BRAND_SQL, ()),
    (gold.sales_channel_mix_over_time, ref.SALES_CHANNEL_MIX_OVER_TIME_SQL, ()),
    (gold.distributor_portfolio_diversity, ref.DISTRIBUTOR_PORTFOLIO_DIVERSITY_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_layer_matches_reference_sql(spark, request, folder, job, sql, drop):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, drop)


def test_fact_sale_ids_unique_and_complete(spark, sf0001):
    df = silver.fact_sale_ids(spark, sf0001)
    n = df.count()
    assert n == silver.fact_sales_unique_keys(spark, sf0001).count()
    assert df.select("sale_id").distinct().count() == n
    again = silver.fact_sale_ids(spark, sf0001).repartition(5)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_harmonized_layouts_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(bronze.harmonize_legacy_exports(spark, data_dir), ref.HARMONIZE_LEGACY_EXPORTS_SQL, data_dir)
