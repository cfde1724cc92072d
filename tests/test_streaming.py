"""Streaming jobs over a landing folder the test fills itself, including a restart."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellarflow.streaming import ingest

COLS = ingest.RAW_SALES_COLUMNS


def _line(date, code, name, dist, chan, vol, path):
    return {"DATE": date, "INVOICE_NO": "NF1", "CE_BRAND_FLVR": code, "BRAND_NM": name, "BTLR_ORG_LVL_C_DESC": dist,
            "OUTLET_CD": "PDV-1", "TRADE_CHNL_DESC": chan, "PKG_CAT_DESC": "CAN", "UNITS": "1", "VOLUME": vol,
            "REGION": "SUL", "input_file": path}


def _land(folder, name, rows, mtime):
    table = pa.table({c: [r[c] for r in rows] for c in COLS}, schema=pa.schema([(c, pa.string()) for c in COLS]))
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


# Made-up export lines, including a repeated line, a null-token amount and an empty line.
FILE_A = [_line("1/2/2024", "101", "FIZZ LEMON", "NORTH", "CINEMA", "$10.00", "raw/sales/a.csv"),
          _line("1/2/2024", "101", "FIZZ LEMON", "NORTH", "CINEMA", "$10.00", "raw/sales/a.csv"),
          _line("1/3/2024", "102", "COLA", "SOUTH", "KIOSK", "NA", "raw/sales/a.csv")]
EMPTY = {c: None for c in COLS} | {"input_file": "raw/sales/b.csv"}
FILE_B = [EMPTY,
          _line("2024-01-05", "102", "COLA", "NORTH", "CINEMA", "5", "raw/sales/b.csv")]
FILE_C = [_line("1/9/2024", "103", " BERRY  WILD ", "SOUTH", "KIOSK", "(5.00)", "raw/sales/c.csv")]


def test_bronze_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "sink", "ckpt"))
    os.makedirs(landing)
    _land(landing, "a.parquet", FILE_A, 1_000_000)
    _land(landing, "b.parquet", FILE_B, 1_000_060)
    ingest.stream_bronze(ingest.landed_sales(spark, landing), sink, ckpt)
    first = ingest.read_sink(spark, sink).count()
    assert first == 4
    _land(landing, "c.parquet", FILE_C, 1_000_120)
    ingest.stream_bronze(ingest.landed_sales(spark, landing), sink, ckpt)
    rows = ingest.read_sink(spark, sink).collect()
    assert Counter(r.INPUT_FILE for r in rows) == {"raw/sales/a.csv": 3, "raw/sales/b.csv": 1, "raw/sales/c.csv": 1}
    usd = sorted(float(r.USD_VOLUME) for r in rows)
    assert usd == [0.0, 0.0, 5.0, 10.0, 10.0]
    c = [r for r in rows if r.INPUT_FILE == "raw/sales/c.csv"][0]
    assert c.BRAND_NM == " BERRY  WILD " and float(c.USD_VOLUME) == 0.0


def test_running_totals_do_not_depend_on_batching(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for i, rows in enumerate([FILE_A, FILE_B, FILE_C]):
        _land(landing, f"f{i}.parquet", rows, 1_000_000 + 60 * i)
    results = []
    for per_batch in (1, 3):
        sink, ckpt = os.path.join(scratch_dir, f"sink{per_batch}"), os.path.join(scratch_dir, f"ckpt{per_batch}")
        ingest.running_totals(ingest.landed_sales(spark, landing, per_batch), sink, ckpt)
        results.append(Counter(tuple(r) for r in ingest.read_sink(spark, sink, latest_only=True)
                               .select("distributor", "channel", "total_sales_usd", "n_lines").collect()))
    assert results[0] == results[1]
    assert results[0][("NORTH", "CINEMA", 25.0, 3)] == 1


def test_a_long_backlog_needs_few_batches(spark, scratch_dir):
    landing, sink = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "sink")
    os.makedirs(landing)
    for i in range(7):
        _land(landing, f"f{i}.parquet", FILE_A, 1_000_000 + 60 * i)
    ingest.stream_bronze(ingest.landed_sales(spark, landing, most_batches=2), sink, os.path.join(scratch_dir, "ckpt"))
    assert ingest.read_sink(spark, sink).count() == 7 * len(FILE_A)
    assert sorted(d for d in os.listdir(sink) if d.startswith("batch_id=")) == ["batch_id=0", "batch_id=1"]


def _three_batches(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for i, rows in enumerate([FILE_A, FILE_B, FILE_C]):
        _land(landing, f"f{i}.parquet", rows, 1_000_000 + 60 * i)
    return ingest.landed_sales(spark, landing), os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")


def _count_cleaning(monkeypatch):
    calls, clean = [], ingest.cleaning.clean_sales
    monkeypatch.setattr(ingest.cleaning, "clean_sales", lambda *args, **kwargs: calls.append(1) or clean(*args, **kwargs))
    return calls


def test_bronze_cleaning_is_planned_once_for_all_batches(spark, scratch_dir, monkeypatch):
    stream, sink, ckpt = _three_batches(spark, scratch_dir)
    calls = _count_cleaning(monkeypatch)
    ingest.stream_bronze(stream, sink, ckpt)
    rows = ingest.read_sink(spark, sink)
    assert rows.columns == ingest.BRONZE_STREAM_COLUMNS and rows.count() == 5
    assert rows.select("LOADED_AT").distinct().count() == 3  # each batch has its own time
    assert len(calls) == 1


def test_quarantine_plans_its_checks_once_for_all_batches(spark, scratch_dir, monkeypatch):
    stream, sink, ckpt = _three_batches(spark, scratch_dir)
    valid = os.path.join(scratch_dir, "valid")
    calls = _count_cleaning(monkeypatch)
    ingest.quarantine(stream, spark.createDataFrame([("CINEMA",)], "TRADE_CHNL_DESC string"), sink, valid, ckpt)
    failing = Counter((r.TRADE_CHNL_DESC, tuple(r.reasons)) for r in ingest.read_sink(spark, sink).collect())
    assert failing == {("KIOSK", ("missing_amount", "unknown_channel")): 1, ("KIOSK", ("bad_amount", "unknown_channel")): 1}
    assert sorted(float(r.USD_VOLUME) for r in ingest.read_sink(spark, valid).collect()) == [5.0, 10.0, 10.0]
    assert len(calls) == 1


def test_top_channels_work_out_the_channels_once_for_all_batches(spark, scratch_dir):
    stream, sink, ckpt = _three_batches(spark, scratch_dir)
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def label(text):
        made.add(1)
        return text

    channels = spark.createDataFrame([("CINEMA",)], "label string").select(label("label").alias("TRADE_CHNL_DESC"))
    ingest.top_channels(stream, channels, sink, ckpt)
    assert [tuple(r) for r in ingest.read_sink(spark, sink, latest_only=True).collect()] == [("NORTH", 1, "CINEMA", 25.0)]
    assert made.value == 1


def test_daily_state_stays_in_few_partitions(spark, scratch_dir):
    stream, sink, ckpt = _three_batches(spark, scratch_dir)
    before = spark.conf.get(ingest.SHUFFLE_PARTITIONS)
    spark.conf.set(ingest.SHUFFLE_PARTITIONS, 20)
    try:
        ingest.daily_sales_with_watermark(stream, sink, ckpt, lateness="0 days")
        assert spark.conf.get(ingest.SHUFFLE_PARTITIONS) == "20"
    finally:
        spark.conf.set(ingest.SHUFFLE_PARTITIONS, before)
    days = {(r.distributor, str(r.day), r.total_sales_usd, r.n_lines) for r in ingest.read_sink(spark, sink).collect()}
    assert days == {("NORTH", "2024-01-02", 20.0, 2), ("SOUTH", "2024-01-03", 0.0, 1), ("NORTH", "2024-01-05", 5.0, 1)}
    assert len([d for d in os.listdir(os.path.join(ckpt, "state", "0")) if d.isdigit()]) == ingest.STATE_PARTITIONS
