"""Delivered files to stored tables. The small files are made up for the tests."""

import io
import os
import subprocess
import sys
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarflow.functions.text import HeaderError, normalize_header
from cellarflow.plans import jobs, raw_area
from cellarflow.sources.routing import RoutingError

RUN = datetime(2024, 5, 6)
LOOKUP = ("raw/channel_2.csv", "TRADE_CHNL_DESC,TRADE_GROUP_DESC,TRADE_TYPE_DESC\nA,G,T\nA,G,T\n\n,,\n\"B,C\",\"two\nlines\",\n".encode())
FILES = [
    ("raw/a sales região+1.csv", '﻿DATE\tBRAND_NM\t$ Volume\tVOLUME_HL\r\n1/2/2021\t"TWO\r\nLINES ""X"""\t5\t900\r\n\r\n\t\t\t\r\n1/3/2021\tSHORT'.encode("utf-16-le")),
    ("raw/b_SALES.csv", "﻿ date \tVolume Usd\tbrand-nm\tREGION\n1/4/2021\t7\tLATE\tNORTH\n".encode("utf-16-be")),
    ("raw/empty_sales.csv", "﻿DATE\tREGION\n".encode("utf-16-le")), ("raw/channel_1.csv", b"X\n1\n"), ("raw/sales.csv.tmp", b"\xff"), ("raw/sales.CSV", b""), LOOKUP,
]


WHOLE = ("raw/whole_sales.csv", "﻿DATE\tCE_BRAND_FLVR\tBRAND_NM\tBTLR_ORG_LVL_C_DESC\tTRADE_CHNL_DESC\tVOLUME\n1/5/2021\t7\tCOLA\tNORTH\tA\t3\n".encode("utf-16-le"))


def delivered(spark, rows):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")


def test_each_file_has_its_own_header(spark):
    sales, channel = raw_area.bronze_from_files(delivered(spark, FILES), RUN)
    found = {(r.INPUT_FILE, r.DATE.day, r.BRAND_NM, float(r.USD_VOLUME), r.REGION, r.VOLUME_HL) for r in sales.collect()}
    assert found == {("raw/a sales região+1.csv", 2, 'TWO\r\nLINES "X"', 5.0, None, "900"), ("raw/a sales região+1.csv", 3, "SHORT", 0.0, None, None),
                     ("raw/b_SALES.csv", 4, "LATE", 7.0, "NORTH", None)}
    assert sales.count() == 3
    unknown = "UNKNOWN"
    assert Counter(tuple(r)[:3] for r in channel.select("TRADE_CHNL_DESC", "TRADE_GROUP_DESC", "TRADE_TYPE_DESC").collect()) == Counter(
        [("A", "G", "T"), (unknown,) * 3, ("B,C", "two\nlines", unknown)])


def test_folder_and_table_read_the_same(spark, scratch_dir):
    for path, content in FILES:
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, path)), exist_ok=True)
        with open(os.path.join(scratch_dir, path), "wb") as f:
            f.write(content)
    of = lambda tables: [sorted(map(str, t.collect())) for t in tables]
    assert of(raw_area.bronze_from_raw_area(spark, scratch_dir, RUN)) == of(raw_area.bronze_from_files(delivered(spark, FILES), RUN))


def gold(spark):
    return {name: Counter(map(tuple, spark.table(f"gold.{name}").collect())) for name in jobs.GOLD_TABLES}


ANOTHER_RUN = """
import os, sys
from datetime import datetime
from pyspark.sql import SparkSession
from cellarflow.plans import jobs
from cellarflow.sources import catalog
spark = SparkSession.builder.master("local[2]").config("spark.sql.warehouse.dir", sys.argv[1]).config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC").getOrCreate()
if sys.argv[3] == "stop":
    jobs.write_gold = lambda release: os._exit(3)
elif sys.argv[3] == "read":
    catalog.attach_published(spark)
else:
    jobs.raw_area_refresh(spark, sys.argv[2], datetime(2024, 5, 6))
if sys.argv[3] == "stop":
    jobs.raw_area_refresh(spark, sys.argv[2], datetime(2025, 5, 6))
print("ROWS", sorted(map(str, spark.table("gold.sales_by_brand_month").collect())), sorted(map(str, spark.table("bronze.channel_bronze").collect())))
"""


def test_other_processes_read_and_repeat_a_refresh(sf0001, scratch_dir):
    def run(what):
        done = subprocess.run([sys.executable, "-c", ANOTHER_RUN, scratch_dir + "/warehouse", sf0001, what], capture_output=True, text=True, timeout=300)
        return done.returncode, done.stdout[done.stdout.find("ROWS"):]

    code, first = run("refresh")
    assert code == 0 and len(first) > 1000
    assert run("stop")[0] == 3  # killed after bronze and silver were written
    assert run("read") == (0, first)
    assert run("refresh") == (0, first)
