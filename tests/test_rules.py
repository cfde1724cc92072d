"""Column rules and small-table edge cases, on rows the tests build."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cellarflow.functions import parse, text
from cellarflow.operators import cleaning, dimensions, kpis
from cellarflow.sources import routing

RUN = datetime(2024, 1, 1)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_money_rule(spark):
    df = _one_col(spark, ["-$5", "1e3", "(5.00)", "nan", "1.234,56", "$1,234.50", "inf", "1e14", None, "$ -"])
    got = [r[0] for r in df.select(parse.usd_amount(F.col("v"))).collect()]
    assert got == [Decimal("-5"), Decimal("1000"), Decimal("0"), Decimal("0"), Decimal("1.2346"),
                   Decimal("1234.5"), Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0")]
    bad = [r[0] for r in df.select(parse.amount_is_bad(F.col("v"))).collect()]
    assert bad == [False, False, True, True, False, False, True, True, False, True]


def test_date_rule(spark):
    df = _one_col(spark, ["1/2/2006", "13/2/2006", "2/30/2006", "20060102", "2006-01-02", "1/2/2006 7:05",
                          "2006-1-2", "TBD", None])
    got = df.select(parse.sale_date(F.col("v")).alias("d"), parse.matched_date_format(F.col("v")).alias("f")).collect()
    assert [r.d for r in got] == [datetime(2006, 1, 2), datetime(2006, 2, 13), datetime(2000, 1, 1),
                                  datetime(2006, 1, 2), datetime(2006, 1, 2), datetime(2006, 1, 2, 7, 5),
                                  datetime(2000, 1, 1), datetime(2000, 1, 1), datetime(2000, 1, 1)]
    assert [r.f for r in got] == ["M/d/yyyy", "d/M/yyyy", None, "yyyyMMdd", "yyyy-MM-dd", "M/d/yyyy H:mm",
                                  None, None, None]


def test_brand_split_rule(spark):
    df = _one_col(spark, [" FIZZ LEMON", "BERRY  WILD\tMIX", "COLA", None, "   ", "nan", " ACAI　ZERO ",
                          "fizz", "\x1cX Y"])
    b, f = text.brand_and_flavor(F.col("v"))
    got = [tuple(r) for r in df.select(b, f).collect()]
    assert got == [("FIZZ", "LEMON"), ("BERRY", "WILD MIX"), ("COLA", "REGULAR"), ("UNKNOWN", "UNKNOWN"),
                   ("UNKNOWN", "UNKNOWN"), ("UNKNOWN", "UNKNOWN"), ("ACAI", "ZERO"), ("fizz", "REGULAR"),
                   ("X", "Y")]


def test_null_tokens_and_region_key(spark):
    raw = spark.createDataFrame([("1/2/2021", "7", "A B", "NA", "K", "5", None, "raw/sales/x.csv"),
                                 ("1/2/2021", "007", "A C", "D", "K", "5", "Sul", "raw/sales/x.csv"),
                                 ("1/2/2021", "7", "A B", "D", "K", "5", "SUL", "raw/sales/x.csv")],
                                "DATE string, CE_BRAND_FLVR string, BRAND_NM string, BTLR_ORG_LVL_C_DESC string, "
                                "TRADE_CHNL_DESC string, VOLUME string, REGION string, input_file string")
    bronze = cleaning.clean_sales(raw, RUN)
    assert bronze.where("BTLR_ORG_LVL_C_DESC = 'UNKNOWN'").count() == 1
    regions = {r.region_name: (r.region_id, r.region_code) for r in dimensions.dim_region(bronze).collect()}
    assert regions[None] == ("6adf97f83acf", "UNK")
    assert regions["Sul"][1] == regions["SUL"][1] == "SUL"
    assert dimensions.dim_brand(bronze).select("CE_BRAND_FLVR").distinct().count() == 2


def test_brand_fan_out_and_unique_keys(spark):
    raw = spark.createDataFrame([("1/2/2021", "A", "A X", "D", "K", "10", "raw/sales/x.csv"),
                                 ("1/3/2021", "A", "A Y", "D", "K", "20", "raw/sales/x.csv")],
                                "DATE string, CE_BRAND_FLVR string, BRAND_NM string, BTLR_ORG_LVL_C_DESC string, "
                                "TRADE_CHNL_DESC string, VOLUME string, input_file string")
    bronze = cleaning.clean_sales(raw, RUN)
    dim_brand = dimensions.dim_brand(bronze)
    dim_channel = spark.createDataFrame([("x", "K", "G", "T")], "channel_id string, TRADE_CHNL_DESC string, "
                                        "TRADE_GROUP_DESC string, TRADE_TYPE_DESC string")
    fact = dimensions.fact_sales(bronze, dim_brand, dim_channel, RUN)
    assert fact.count() == 4 and float(fact.agg(F.sum("USD_VOLUME")).first()[0]) == 60
    g2 = kpis.sales_by_brand_month(fact, dim_brand).agg(F.sum("total_sales_usd")).first()[0]
    assert g2 == 120
    unique = dimensions.fact_sales(bronze, dim_brand, dim_channel, RUN, unique_keys=True)
    assert unique.count() == 2 and float(unique.agg(F.sum("USD_VOLUME")).first()[0]) == 30
    summary = dimensions.fact_monthly_summary(bronze, dim_brand, dim_channel)
    assert kpis.sales_by_brand_month(summary, dim_brand).agg(F.sum("total_sales_usd")).first()[0] == 120


def test_lookup_dedup_happens_before_fill(spark):
    raw = spark.createDataFrame([("K", "G", None, "raw/channel_1.csv"), ("K", "G", "UNKNOWN", "raw/channel_1.csv"),
                                 ("K", "G", None, "raw/channel_1.csv")],
                                "TRADE_CHNL_DESC string, TRADE_GROUP_DESC string, TRADE_TYPE_DESC string, input_file string")
    bronze = cleaning.clean_channel(raw, RUN)
    assert bronze.count() == 2
    assert dimensions.dim_channel(bronze).count() == 1


def test_rank_ties_break_by_label(spark):
    fact = spark.createDataFrame([(datetime(2021, 1, 1), "b", "d", c, "r", Decimal(5)) for c in "ABCD"],
                                 "date timestamp_ntz, brand_id string, distributor_id string, channel_id string, "
                                 "region_id string, USD_VOLUME decimal(18,4)")
    dist = spark.createDataFrame([("d", "NORTH")], "distributor_id string, BTLR_ORG_LVL_C_DESC string")
    chan = spark.createDataFrame([(c, c) for c in "ABCD"], "channel_id string, TRADE_CHNL_DESC string")
    got = [r.trade_group for r in kpis.top_channels_per_distributor(fact, dist, chan).collect()]
    assert got == ["A", "B", "C"]


def test_routing_rules(spark):
    objs = spark.createDataFrame([(p,) for p in ["raw/a_sales.csv", "raw/b_sales.csv", "raw/z_sales.CSV",
                                                 "raw/Sales_Export_1.csv", "raw/channel_2021.csv",
                                                 "raw/channel_2023.csv", "raw/sales_channel.csv", "raw/x.tmp"]],
                                 "path string")
    got = {r.path: (r.kind, r.is_latest) for r in routing.route_paths(objs).collect()}
    assert got["raw/z_sales.CSV"] == ("ignored", False)
    assert got["raw/Sales_Export_1.csv"][0] == "sales"
    assert got["raw/sales_channel.csv"] == ("sales", True)
    assert got["raw/channel_2023.csv"] == ("channel", True) and got["raw/channel_2021.csv"] == ("channel", False)


def test_header_only_input_gives_empty_tables(spark):
    raw = spark.createDataFrame([], "DATE string, CE_BRAND_FLVR string, BRAND_NM string, BTLR_ORG_LVL_C_DESC string, "
                                    "TRADE_CHNL_DESC string, VOLUME string, input_file string")
    bronze = cleaning.clean_sales(raw, RUN)
    assert bronze.count() == 0 and dimensions.dim_brand(bronze).count() == 0


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    df = _one_col(spark, ["11/4/2018", "11/4/2018 0:30", "2018-11-04"])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [r[0] for r in df.select(parse.sale_date(F.col("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [datetime(2018, 11, 4), datetime(2018, 11, 4, 0, 30), datetime(2018, 11, 4)]


def test_fact_date_column_fallback_and_default_region(spark):
    raw = spark.createDataFrame([("2021-01-02 00:00:00", "7", "A", "D", "K", Decimal("5"))],
                                "data_venda string, CE_BRAND_FLVR string, BRAND_NM string, "
                                "BTLR_ORG_LVL_C_DESC string, TRADE_CHNL_DESC string, USD_VOLUME decimal(18,4)")
    dim_channel = spark.createDataFrame([], "channel_id string, TRADE_CHNL_DESC string")
    regions = dimensions.dim_region(raw)
    fact = dimensions.fact_sales(raw, None, dim_channel, RUN, dim_region_df=regions)
    row = fact.first()
    assert row.date == datetime(2021, 1, 2) and row.region_id == regions.first().region_id
    assert regions.first().region_name == "DEFAULT_REGION"


def test_fact_amount_falls_back_to_another_volume_column(spark):
    lines = spark.createDataFrame([("1", "A", "D", "C", "1,234.50")], "CE_BRAND_FLVR string, BRAND_NM string, BTLR_ORG_LVL_C_DESC string, TRADE_CHNL_DESC string, VOLUME_HL string")
    lines = lines.withColumn("DATE", F.lit("2024-01-02").cast("timestamp_ntz"))
    channels = spark.createDataFrame([], "channel_id string, TRADE_CHNL_DESC string, TRADE_GROUP_DESC string, TRADE_TYPE_DESC string")
    for bronze, amount in ((lines, 1234.5), (lines.drop("VOLUME_HL"), 0)):
        fact = dimensions.fact_sales(bronze, dimensions.dim_brand(bronze), channels, datetime(2024, 1, 3))
        assert [float(r.USD_VOLUME) for r in fact.collect()] == [amount]
