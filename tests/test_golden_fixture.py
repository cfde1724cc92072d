"""End to end from delivered files: a UTF-16 tab-separated sales export and a lookup
CSV, with values worked out by hand. The rows are made up for the test."""

import os
from datetime import datetime

import pytest

from cellarflow.operators import cleaning, dimensions, kpis
from cellarflow.plans import raw_area

RUN = datetime(2024, 1, 1)
SALES = [
    ["DATE", "CE_BRAND_FLVR", "BRAND_NM", "Btlr_Org_LVL_C_Desc", "TRADE_CHNL_DESC", "$ Volume"],
    ["1/15/2021", "101", " FIZZ LEMON", "NORTH", "KIOSK", "$1,000.50"],
    ["1/20/2021", "101", " FIZZ LEMON", "NORTH", "MARKET", "200"],
    ["2/1/2021", "102", "COLA", "NORTH", "CINEMA", "300.25"],
    ["2/2/2021", "102", "COLA", "NORTH", "CAFE", "50"],
    ["2/3/2021", "103", "BERRY  WILD MIX", "SOUTH", "MARKET", "-25"],
    ["bad", "102", "COLA", "SOUTH", "KIOSK", "abc"],
    ["", "104", "", "", "", "10"],
    ["2/4/2021", "101", " FIZZ LEMON", "SOUTH", "AIRPORT", "75"],
    ["", "", "", "", "", ""],
]
LOOKUP = ["TRADE_CHNL_DESC,TRADE_GROUP_DESC,TRADE_TYPE_DESC", "KIOSK,SERVICES,MIX", "KIOSK,SERVICES,MIX",
          "MARKET,GROCERY,MIX", "CINEMA,ENTERTAINMENT,", "CAFE,SERVICES,MIX"]


@pytest.fixture()
def raw_root(scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(root, "exports"))
    with open(os.path.join(root, "exports", "sales.csv"), "wb") as f:
        f.write("\r\n".join("\t".join(r) for r in SALES).encode("utf-16") + "\r\n".encode("utf-16-le"))
    with open(os.path.join(root, "channel.csv"), "w") as f:
        f.write("\n".join(LOOKUP) + "\n")
    with open(os.path.join(root, "notes.pdf"), "w") as f:
        f.write("not data")
    return root


def test_golden_fixture_end_to_end(spark, raw_root):
    sales, channel = raw_area.bronze_from_raw_area(spark, raw_root, RUN)
    rows = sales.collect()
    assert len(rows) == 8
    assert sum(r.USD_VOLUME for r in rows) == pytest.approx(1610.75)
    assert sum(1 for r in rows if r.DATE == datetime(2000, 1, 1)) == 2
    assert {r.INPUT_FILE for r in rows} == {"exports/sales.csv"}
    ch = {r.TRADE_CHNL_DESC: r for r in channel.collect()}
    assert channel.count() == 4 and ch["CINEMA"].TRADE_TYPE_DESC == "UNKNOWN"

    dim_brand = dimensions.dim_brand(sales)
    brands = {(r.brand, r.flavor) for r in dim_brand.collect()}
    assert brands == {("FIZZ", "LEMON"), ("COLA", "REGULAR"), ("BERRY", "WILD MIX"), ("UNKNOWN", "UNKNOWN")}
    assert {r.brand_id for r in dim_brand.where("CE_BRAND_FLVR = '101'").collect()} == {"38b3eff8baf5"}
    dist = dimensions.dim_distributor(sales)
    assert {r.BTLR_ORG_LVL_C_DESC: r.distributor_id for r in dist.collect()}["NORTH"] == "2bf8f791695c"
    assert [tuple(r) for r in dimensions.dim_region(sales).collect()] == [("118458b64174", "DEFAULT_REGION", "DEFAULT")]
    dim_channel = dimensions.dim_channel(channel)
    assert {r.TRADE_CHNL_DESC: r.channel_id for r in dim_channel.collect()}["KIOSK"] == "225d1a31d94e"
    dates = dimensions.dim_date(sales).collect()
    assert len(dates) == 7
    assert (datetime(2000, 1, 1), 2000, 1, "January", 52, "Saturday") in [tuple(r) for r in dates]
    fact = dimensions.fact_sales(sales, dim_brand, dim_channel, RUN)
    assert fact.count() == 8 and fact.where("channel_id IS NULL").count() == 2

    g1 = {tuple(r) for r in kpis.top_channels_per_distributor(fact, dist, dim_channel).collect()}
    assert g1 == {("NORTH", "KIOSK", 1000.5), ("NORTH", "CINEMA", 300.25), ("NORTH", "MARKET", 200.0),
                  ("SOUTH", "KIOSK", 0.0), ("SOUTH", "MARKET", -25.0)}
    g2 = {tuple(r) for r in kpis.sales_by_brand_month(fact, dim_brand).collect()}
    assert g2 == {("BERRY", 2021, 2, -25.0), ("COLA", 2000, 1, 0.0), ("COLA", 2021, 2, 350.25),
                  ("FIZZ", 2021, 1, 1200.5), ("FIZZ", 2021, 2, 75.0), ("UNKNOWN", 2000, 1, 10.0)}
    g3 = {tuple(r) for r in kpis.lowest_brand_per_distributor(fact, dim_brand, dist).collect()}
    assert g3 == {("NORTH", "COLA", 350.25), ("SOUTH", "BERRY", -25.0), ("UNKNOWN", "UNKNOWN", 10.0)}


def test_big_endian_and_quoted_values_read_the_same(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    os.makedirs(root)
    # Made-up lines: an accented name and a doubled quote inside a quoted value.
    body = "DATE\tBRAND_NM\tVOLUME\r\n1/2/2021\tAÇAÍ\t5\r\n1/3/2021\t\"SAY \"\"HI\"\"\"\t6\r\n"
    with open(os.path.join(root, "le_sales.csv"), "wb") as f:
        f.write(body.encode("utf-16"))
    with open(os.path.join(root, "z_sales.csv"), "wb") as f:
        f.write(b"\xfe\xff" + body.encode("utf-16-be"))
    with open(os.path.join(root, "channel.csv"), "w") as f:
        f.write("TRADE_CHNL_DESC,TRADE_GROUP_DESC,TRADE_TYPE_DESC\nA,B,C\n")
    sales, _ = raw_area.bronze_from_raw_area(spark, root, RUN)
    by_file = {}
    for r in sales.collect():
        by_file.setdefault(r.INPUT_FILE, set()).add((r.DATE, r.BRAND_NM, float(r.USD_VOLUME)))
    assert by_file["le_sales.csv"] == by_file["z_sales.csv"]
    assert (datetime(2021, 1, 3), 'SAY "HI"', 6.0) in by_file["le_sales.csv"]
    single, _ = raw_area.bronze_from_raw_area(spark, root, RUN, all_files=False)
    assert {r.INPUT_FILE for r in single.collect()} == {"z_sales.csv"}


def test_header_collisions_are_rejected():
    with pytest.raises(cleaning.HeaderError):
        cleaning.normalized_names(["a b", "a-b"])
    with pytest.raises(cleaning.HeaderError):
        cleaning.normalized_names(["$"])
    assert cleaning.normalized_names(["$ Volume", "2021 sales", "Região"]) == ["VOLUME", "COL_2021_SALES", "REGI_O"]
