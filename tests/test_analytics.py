import pytest

from cellarflow.plans import analytics
from cellarflow.plans import sql_reference as ref
from tests.helpers import assert_matches_sql

CASES = [
    (analytics.sales_by_distributor_month, ref.SALES_BY_DISTRIBUTOR_MONTH_SQL),
    (analytics.sales_by_region_month, ref.SALES_BY_REGION_MONTH_SQL),
    (analytics.running_total_by_brand, ref.RUNNING_TOTAL_BY_BRAND_SQL),
    (analytics.moving_average_3m_by_brand, ref.MOVING_AVERAGE_3M_BY_BRAND_SQL),
    (analytics.yoy_growth_by_brand, ref.YOY_GROWTH_BY_BRAND_SQL),
    (analytics.pareto_brands_by_distributor, ref.PARETO_BRANDS_BY_DISTRIBUTOR_SQL),
    (analytics.daily_sales_gap_filled, ref.DAILY_SALES_GAP_FILLED_SQL),
    (analytics.distributor_channel_pivot, ref.DISTRIBUTOR_CHANNEL_PIVOT_SQL),
    (analytics.weekly_sales_iso, ref.WEEKLY_SALES_ISO_SQL),
    (analytics.top_brands_overall, ref.TOP_BRANDS_OVERALL_SQL),
    (analytics.brand_rank_per_distributor, ref.BRAND_RANK_PER_DISTRIBUTOR_SQL),
    (analytics.sales_by_channel_group_rollup, ref.SALES_BY_CHANNEL_GROUP_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analytics_match_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
