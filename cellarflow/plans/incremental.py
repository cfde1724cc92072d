"""Incremental loads over sales files in landing order.

Files are taken in order of (landed_at, path) and processed in batches. Every attempt at
a batch writes to folders of its own, and the ledger names the attempt only after all of
its output is complete. Readers take the output of attempts in the ledger alone, so what
a stopped run left behind is never seen: no file is loaded twice and none is lost,
whatever the batch sizes before and after a restart.

State lives under a folder given by the caller; by default a fresh folder under the
cluster's checkpoint folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellarflow import config
from cellarflow.operators import cleaning, dimensions, kpis
from cellarflow.plans.layers import Layers
from cellarflow.sources import routing, tables

BRONZE_SCHEMA = ("DATE timestamp_ntz, CE_BRAND_FLVR string, BRAND_NM string, BTLR_ORG_LVL_C_DESC string, "
                 "TRADE_CHNL_DESC string, REGION string, INPUT_FILE string, USD_VOLUME decimal(18,4)")
BRONZE_COLUMNS = [c.split()[0] for c in BRONZE_SCHEMA.split(", ")]
LEDGER_SCHEMA = "path string, content_md5 string, status string, batch bigint, attempt string, landed_at timestamp"
#: Files in the first batch. Later ones have as many files as are loaded already, so that a long backlog needs few batches and what each of them
#: reads again of earlier ones adds up to no more than a few times the input.
BATCH_FILES = 1000
#: No batch has more than this many times the files of the first; their listing rows reach Spark's driver.
LARGEST_BATCH = 50


def routed_sales_files(landing: DataFrame) -> DataFrame:
    """The listing's routed sales files, one row for each path."""
    files = landing.where(routing.is_sales_path(F.col("path")))
    return files.groupBy("path").agg(F.min(F.struct("landed_at", "content_md5")).alias("f")).select("path", "f.*")


class FileBatchLoader:
    """Drives batches of pending files; subclasses say what a batch writes."""

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str, batch_size: int, run_ts: datetime):
        self.spark = spark
        self.data_dir = data_dir
        self.state_dir = state_dir.rstrip("/")
        self.batch_size = batch_size
        self.run_ts = run_ts

    def ledger(self) -> DataFrame:
        return tables.stored_or_empty(self.spark, f"{self.state_dir}/ledger", LEDGER_SCHEMA)

    def next_files(self) -> list[Row]:
        """The next batch: the first files (path, landed_at, content_md5) in order that the ledger lacks."""
        size = min(max(self.batch_size, self.ledger().count()), LARGEST_BATCH * self.batch_size)
        files = routed_sales_files(tables.landing_objects(self.spark, self.data_dir))
        pending = files.join(self.ledger().select("path"), "path", "left_anti")
        return pending.orderBy("landed_at", "path").limit(size).collect()

    def process_batch(self, attempt: str, files: list[Row]) -> list[str]:
        """Write the batch's output into the attempt's folders and return each file's status."""
        raise NotImplementedError

    def record(self, batch: int, attempt: str, files: list[Row], statuses: list[str]) -> None:
        """Make the attempt's output part of the stored tables, with one ledger file that appears whole."""
        entries = [(f.path, f.content_md5, status, batch, attempt, f.landed_at) for f, status in zip(files, statuses)]
        self.spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.state_dir}/ledger")

    def run(self, max_batches: int | None = None) -> None:
        count = 0
        while (max_batches is None or count < max_batches) and (files := self.next_files()):
            last = self.ledger().agg(F.max("batch")).first()[0]
            attempt = uuid.uuid4().hex
            statuses = self.process_batch(attempt, files)
            self.record(0 if last is None else last + 1, attempt, files, statuses)
            count += 1

    def folder(self, table: str, attempt: str) -> str:
        return f"{self.state_dir}/{table}/attempt={attempt}"

    def stored(self, table: str, schema: str) -> DataFrame:
        """The table's rows from all attempts in the ledger, with their batch."""
        rows = tables.stored_or_empty(self.spark, f"{self.state_dir}/{table}", f"{schema}, attempt string")
        return rows.join(self.ledger().select("attempt", "batch").distinct(), "attempt").drop("attempt")

    def clean_lines(self, paths: list[str]) -> DataFrame:
        """Bronze rows of the given files."""
        raw = routing.routed_sales_lines(tables.sales_raw(self.spark, self.data_dir))
        wanted = F.broadcast(self.spark.createDataFrame([(path,) for path in paths], "input_file string"))
        near = raw.where(F.col("input_file").between(min(paths), max(paths)))  # lets the scan skip what holds other files only
        return cleaning.clean_sales(near.join(wanted, "input_file", "left_semi"), self.run_ts).select(*BRONZE_COLUMNS)


class BronzeLoader(FileBatchLoader):
    """Appends the bronze rows of each new file, skipping re-delivered copies (same
    digest as a file already loaded). Files without a digest are always loaded."""

    def process_batch(self, attempt, files):
        digests = self.spark.createDataFrame([(f.content_md5,) for f in files], "content_md5 string")
        known = self.ledger().where("status = 'loaded'").join(digests, "content_md5", "left_semi")
        seen = {r.content_md5 for r in known.select("content_md5").distinct().collect()}
        statuses = []
        for f in files:
            statuses.append("skipped" if f.content_md5 in seen else "loaded")
            if f.content_md5 is not None:
                seen.add(f.content_md5)
        kept = [f.path for f, status in zip(files, statuses) if status == "loaded"]
        if kept:
            self.clean_lines(kept).write.parquet(self.folder("bronze", attempt))
        return statuses

    def bronze(self) -> DataFrame:
        return self.stored("bronze", BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def incremental_bronze_load(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            batch_size: int = BATCH_FILES, run_ts: datetime | None = None) -> DataFrame:
    """Bronze rows of every routed sales file loaded once, re-delivered copies skipped."""
    loader = BronzeLoader(spark, data_dir, state_dir or config.shared_state_dir(spark, "bronze_load"),
                          batch_size, config.run_time(run_ts))
    loader.run()
    return loader.bronze()


class BrandUpsert(FileBatchLoader):
    """Adds the (code, raw name) pairs first seen in each batch to the brand dimension;
    existing members are never rewritten."""

    SCHEMA = ("brand_id string, CE_BRAND_FLVR string, BRAND_NM string, brand string, flavor string, "
              "first_seen_file string")

    def dim(self) -> DataFrame:
        return self.stored("dim_brand", self.SCHEMA).drop("batch")

    def process_batch(self, attempt, files):
        order = self.spark.createDataFrame([(f.path, i) for i, f in enumerate(files)], "INPUT_FILE string, seq bigint")
        rows = self.clean_lines([f.path for f in files]).join(F.broadcast(order), "INPUT_FILE")
        firsts = (rows.groupBy("CE_BRAND_FLVR", "BRAND_NM")
                  .agg(F.min(F.struct("seq", "INPUT_FILE")).alias("first")))
        existing = self.dim()
        new = config.stored_once(firsts.join(existing, (firsts["CE_BRAND_FLVR"] == existing["CE_BRAND_FLVR"])
                                             & firsts["BRAND_NM"].eqNullSafe(existing["BRAND_NM"]), "left_anti"), "new-brands")
        members = dimensions.brand_members(new.select("CE_BRAND_FLVR", "BRAND_NM"))
        out = members.join(new.select("CE_BRAND_FLVR", "BRAND_NM", F.col("first.INPUT_FILE").alias("first_seen_file")),
                           (members["CE_BRAND_FLVR"] == new["CE_BRAND_FLVR"]) & members["BRAND_NM"].eqNullSafe(new["BRAND_NM"]))
        out.select(members["brand_id"], members["CE_BRAND_FLVR"], members["BRAND_NM"], "brand", "flavor",
                   "first_seen_file").write.parquet(self.folder("dim_brand", attempt))
        return ["loaded"] * len(files)


def dim_brand_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     batch_size: int = BATCH_FILES) -> DataFrame:
    """The brand dimension maintained batch by batch, with each pair's first file."""
    job = BrandUpsert(spark, data_dir, state_dir or config.shared_state_dir(spark, "brand_upsert"),
                      batch_size, config.run_time(None))
    job.run()
    return job.dim()


class BrandMonthRefresh(FileBatchLoader):
    """Keeps sales_by_brand_month current. Each batch stores its bronze rows and its new
    brand pairs, finds the (brand, month) cells it can change - months of its own lines,
    plus every month of a code that gained a raw name (its fan-out changed) - and
    recomputes just those cells from the loaded lines of the codes feeding those brands.
    The table holds each cell as the last batch that changed it left it; a cell that no
    longer has sales is stored with a null total, which removes it."""

    LINES = f"{BRONZE_SCHEMA}, year int, month int"
    PAIRS = "CE_BRAND_FLVR string, BRAND_NM string"
    CELLS = "brand_name string, year bigint, month bigint, total_sales_usd double"

    def __init__(self, spark, data_dir, state_dir, batch_size, run_ts: datetime, channel_bronze: DataFrame):
        super().__init__(spark, data_dir, state_dir, batch_size, run_ts)
        self.dim_channel = dimensions.dim_channel(channel_bronze)

    def process_batch(self, attempt, files):
        # Lines are stored by month, so recomputing cells reads only their months. Rebalancing splits large months.
        lines_folder, pairs_folder = self.folder("lines", attempt), self.folder("pairs", attempt)
        lines = self.clean_lines([f.path for f in files]).withColumns({"year": F.year("DATE"), "month": F.month("DATE")})
        lines.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(lines_folder)
        new_lines = self.spark.read.schema(self.LINES).parquet(lines_folder)
        old_pairs = self.stored("pairs", self.PAIRS).drop("batch")
        batch_pairs = new_lines.select("CE_BRAND_FLVR", "BRAND_NM").distinct()
        batch_pairs.join(old_pairs, (batch_pairs["CE_BRAND_FLVR"] == old_pairs["CE_BRAND_FLVR"])
                         & batch_pairs["BRAND_NM"].eqNullSafe(old_pairs["BRAND_NM"]), "left_anti").write.parquet(pairs_folder)
        added = self.spark.read.schema(self.PAIRS).parquet(pairs_folder)

        all_lines = self.stored("lines", self.LINES).drop("batch").unionByName(new_lines)
        dim_brand = dimensions.dim_brand(old_pairs.unionByName(added))
        regrown = added.join(old_pairs, "CE_BRAND_FLVR", "left_semi").select("CE_BRAND_FLVR").distinct()
        touched = (new_lines.select("CE_BRAND_FLVR", "year", "month")
                   .unionByName(all_lines.join(regrown, "CE_BRAND_FLVR", "left_semi").select("CE_BRAND_FLVR", "year", "month"))
                   .distinct())
        brands = dim_brand.select("CE_BRAND_FLVR", F.col("brand").alias("brand_name"))
        cells = touched.join(brands, "CE_BRAND_FLVR").select("brand_name", "year", "month").distinct()
        feeding = brands.join(cells, "brand_name", "left_semi").select("CE_BRAND_FLVR")
        scope = (all_lines.join(cells.select("year", "month").distinct(), ["year", "month"], "left_semi")
                 .join(feeding, "CE_BRAND_FLVR", "left_semi").select(*BRONZE_COLUMNS))
        # A code with k raw names has k fact rows for each line. They are summed once and counted k times.
        fact = dimensions.fact_sales(scope, None, self.dim_channel, self.run_ts, unique_keys=True)
        sums = fact.groupBy("brand_id", F.date_trunc("month", "date").cast("timestamp_ntz").alias("date")).agg(F.sum("USD_VOLUME").alias("t"))
        names = dim_brand.groupBy("brand_id").agg(F.count("*").cast("decimal(9,0)").alias("k"))
        fact = sums.join(names, "brand_id").select("brand_id", "date", (F.col("t") * F.col("k")).alias("USD_VOLUME"))
        fresh = cells.join(kpis.sales_by_brand_month(fact, dim_brand), ["brand_name", "year", "month"], "left")
        fresh.select("brand_name", F.col("year").cast("bigint"), F.col("month").cast("bigint"),
                     F.col("total_sales_usd").cast("double")).write.parquet(self.folder("cells", attempt))
        return ["loaded"] * len(files)

    def table(self) -> DataFrame:
        cells = self.stored("cells", self.CELLS).groupBy("brand_name", "year", "month")
        return cells.agg(F.max_by("total_sales_usd", "batch").alias("total_sales_usd")).where("total_sales_usd is not null")


def incremental_brand_month_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                    batch_size: int = BATCH_FILES) -> DataFrame:
    """sales_by_brand_month kept current file batch by file batch."""
    m = Layers(spark, data_dir)
    job = BrandMonthRefresh(spark, data_dir, state_dir or config.shared_state_dir(spark, "brand_month"),
                            batch_size, m.run_ts, m.channel_bronze)
    job.run()
    return job.table()
