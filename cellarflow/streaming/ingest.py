"""Streaming ingestion of landed sales export files.

The source is Spark's file stream over a landing folder: new files are picked up in
order of modification time, `files_per_batch` at a time, and the stream's checkpoint
records which files each micro-batch consumed. Sinks write each micro-batch to a folder
named by its batch id with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it: together with the checkpoint this gives each line
exactly once in the sink.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellarflow.operators import cleaning, quality, ranking
from cellarflow.operators.kpis import as_double
from cellarflow.plans import raw_area
from cellarflow.sources import routing
from cellarflow.sources.files import AMOUNT

RAW_SALES_COLUMNS = ["DATE", "INVOICE_NO", "CE_BRAND_FLVR", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "OUTLET_CD",
                     "TRADE_CHNL_DESC", "PKG_CAT_DESC", "UNITS", "VOLUME", "REGION", "input_file"]
BRONZE_STREAM_COLUMNS = ["DATE", "CE_BRAND_FLVR", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC", "REGION",
                         "INPUT_FILE", "USD_VOLUME", "LOADED_AT"]
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Every batch writes files for each partition of a stream's state, however few its rows; totals per distributor are few.
STATE_PARTITIONS = 8


def raw_sales_schema(columns: list[str] = RAW_SALES_COLUMNS) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def landed_sales(spark: SparkSession, landing_dir: str, files_per_batch: int = 1,
                 schema: StructType | None = None, most_batches: int | None = None) -> DataFrame:
    """Streaming lines of the sales files in a landing folder (Parquet files holding the
    export's text columns). A file without an `input_file` column gets its own path.

    Every batch has a fixed cost, however few its lines. With `most_batches`, batches are made
    larger where the folder's files would need more than that many."""
    schema = schema or raw_sales_schema()
    if most_batches is not None:
        n_files = len(spark.read.schema(schema).parquet(landing_dir).inputFiles())
        files_per_batch = max(files_per_batch, math.ceil(n_files / most_batches))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing_dir))
    if "input_file" not in schema.fieldNames():
        stream = stream.withColumn("input_file", F.col("_metadata.file_path"))
    return stream


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def _run_stateful(totals: DataFrame, output_mode: str, write, checkpoint_dir: str) -> None:
    """Run a stream of totals with its state in at most STATE_PARTITIONS partitions, whatever the session's shuffles use.

    A stream takes its settings when it starts, so the session's own is put back right after."""
    conf = totals.sparkSession.conf
    before = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, min(int(before), STATE_PARTITIONS))
    try:
        query = (totals.writeStream.outputMode(output_mode).foreachBatch(write)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    finally:
        conf.set(SHUFFLE_PARTITIONS, before)
    query.awaitTermination()


def _batch_dir(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/batch_id={batch_id}"


def stream_bronze(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Clean each micro-batch as bronze and append it; LOADED_AT is the batch's time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("LOADED_AT", F.current_timestamp()).write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run(_clean_stream(stream).select(*BRONZE_STREAM_COLUMNS).writeStream.foreachBatch(write), checkpoint_dir)


def landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Streaming (path, content) of delivered files, from a folder of Parquet files with such rows."""
    return spark.readStream.schema("path string, content binary").option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def stream_delivered_bronze(files: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append the bronze rows of each batch of delivered `files` (path, content) that are sales exports, every file read by its own header.

    Other objects leave no rows. Spark's binary-file stream over a raw area gives such files, and so does `landed_files`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        exports = batch.where(routing.is_sales_path(F.col("path")))
        rows = cleaning.clean_sales(raw_area.sales_lines(exports), _now(), amount_col=AMOUNT)
        raw_area.with_columns(rows, raw_area.SALES_COLUMNS).write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run(files.writeStream.foreachBatch(write), checkpoint_dir)


def read_sink(spark: SparkSession, sink_dir: str, latest_only: bool = False) -> DataFrame:
    """All batches of a sink, or only the latest one (for sinks holding a full table)."""
    df = spark.read.parquet(sink_dir)
    if latest_only:
        last = df.agg(F.max("batch_id").alias("batch_id"))
        df = df.join(F.broadcast(last), "batch_id")
    return df.drop("batch_id")


def _clean_stream(stream: DataFrame) -> DataFrame:
    """Bronze cleaning of streamed lines: narrow, so it runs inside the stream, where it is planned and compiled once for all batches."""
    return cleaning.clean_sales(stream, _now())


def running_totals(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Stateful totals per (distributor, channel); each batch writes the full current table."""
    totals = (_clean_stream(stream)
              .groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"), F.col("TRADE_CHNL_DESC").alias("channel"))
              .agg(F.sum("USD_VOLUME").alias("t"), F.count(F.lit(1)).alias("n_lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("distributor", "channel", as_double("t").alias("total_sales_usd"),
                     F.col("n_lines").cast("bigint")).write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run_stateful(totals, "complete", write, checkpoint_dir)


def top_channels(stream: DataFrame, dim_channel: DataFrame, sink_dir: str, checkpoint_dir: str, n: int = 3) -> None:
    """Stateful totals of matched channels per distributor, re-ranked on every update.

    The channels are worked out once and kept for all batches."""
    labels = dim_channel.select("TRADE_CHNL_DESC").persist()
    totals = (_clean_stream(stream).join(F.broadcast(labels), "TRADE_CHNL_DESC")
              .groupBy(F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"), F.col("TRADE_CHNL_DESC").alias("channel"))
              .agg(F.sum("USD_VOLUME").alias("t")))

    def write(batch: DataFrame, batch_id: int) -> None:
        top = ranking.top_n_per_group(batch, ["distributor"], [F.desc("t"), F.asc("channel")], n)
        top.select("distributor", "rank", "channel", as_double("t").alias("total_sales_usd")) \
            .write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run_stateful(totals, "complete", write, checkpoint_dir)
    labels.unpersist()


def daily_sales_with_watermark(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                               lateness: str = "30 days") -> None:
    """Daily totals per distributor by sale date. A day is closed and emitted once the
    watermark (latest sale time seen minus `lateness`) passes its end; lines for a day
    older than the watermark are dropped. Lines without a real date are left out."""
    lines = (cleaning.clean_sales(stream, _now(), with_flags=True).where(~F.col("DATE_DEFAULTED"))
             .withColumn("sale_ts", F.col("DATE").cast("timestamp")))
    daily = (lines.withWatermark("sale_ts", lateness)
             .groupBy(F.window("sale_ts", "1 day").alias("w"), F.col("BTLR_ORG_LVL_C_DESC").alias("distributor"))
             .agg(F.sum("USD_VOLUME").alias("t"), F.count(F.lit(1)).alias("n_lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("distributor", F.to_date("w.start").alias("day"), as_double("t").alias("total_sales_usd"),
                     F.col("n_lines").cast("bigint")).write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run_stateful(daily, "append", write, checkpoint_dir)


def _now():
    from datetime import datetime, timezone

    return datetime.now(timezone.utc)


def quarantine(stream: DataFrame, dim_channel: DataFrame, quarantine_dir: str, valid_dir: str,
               checkpoint_dir: str) -> None:
    """Route each batch's failing lines (with every reason) to the quarantine sink and the
    rest, cleaned as bronze, to the valid sink.

    The channels are worked out once and kept for all batches."""
    labels = dim_channel.select("TRADE_CHNL_DESC").persist()
    checked = quality.with_reasons(quality.tokenized_lines(stream), labels)
    failing = F.when(F.size("reasons") > 0, F.struct(*quality.QUARANTINE_COLUMNS, "reasons"))
    rows = cleaning.clean_sales(checked.withColumn("FAILING", failing).drop("reasons", quality.EMPTY),
                                _now(), file_col="INPUT_FILE")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("LOADED_AT", F.current_timestamp()).persist()
        batch.where("FAILING is not null").select("FAILING.*").write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id))
        batch.where("FAILING is null").drop("FAILING").write.mode("overwrite").parquet(_batch_dir(valid_dir, batch_id))
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(write), checkpoint_dir)
    labels.unpersist()
