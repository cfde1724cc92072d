"""Data-quality reports on the raw and cleaned sales and on the channel lookup.

Counts are gathered as conditional aggregates in one pass where possible; reports over
distinct texts aggregate the texts first, so per-value work runs once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellarflow.functions import parse, text
from cellarflow.operators import cleaning, ranking
from cellarflow.operators.joins import broadcast_if_bounded
from cellarflow.operators.kpis import as_double

EMPTY = "EMPTY_LINE"


def tokenized_lines(routed: DataFrame, file_col: str = "input_file") -> DataFrame:
    """Routed lines with normalized headers and null tokens, plus an EMPTY_LINE flag
    (every export column null). Nothing is dropped or filled."""
    df = cleaning.normalize_columns(routed)
    file_name = text.normalize_header(file_col)
    exports = [c for c in df.columns if c != file_name]
    df = cleaning.nullify_tokens(df, [c for c in exports if isinstance(df.schema[c].dataType, StringType)])
    empty = F.lit(True)
    for c in exports:
        empty = empty & F.col(c).isNull()
    return df.withColumn(EMPTY, empty)


def parse_money_values(lines: DataFrame) -> DataFrame:
    kept = lines.where(~F.col(EMPTY) & F.col("VOLUME").isNotNull())
    counts = kept.groupBy(F.col("VOLUME").alias("volume_text")).agg(F.count(F.lit(1)).alias("n_lines"))
    v = F.col("volume_text")
    return counts.select("volume_text", parse.usd_amount(v).alias("usd_volume"),
                         parse.money_value(v).isNotNull().alias("valid"), "n_lines")


def parse_date_values(lines: DataFrame) -> DataFrame:
    kept = lines.where(~F.col(EMPTY) & F.col("DATE").isNotNull())
    counts = kept.groupBy(F.col("DATE").alias("date_text")).agg(F.count(F.lit(1)).alias("n_lines"))
    d = F.col("date_text")
    return counts.select("date_text", parse.matched_date_format(d).alias("matched_format"),
                         parse.sale_date(d).alias("parsed"), "n_lines")


def brand_name_split(bronze: DataFrame) -> DataFrame:
    counts = bronze.groupBy(F.col("BRAND_NM").alias("brand_nm")).agg(F.count(F.lit(1)).alias("n_lines"))
    brand, flavor = text.brand_and_flavor(F.col("brand_nm"))
    return counts.select("brand_nm", brand.alias("brand"), flavor.alias("flavor"), "n_lines")


def brand_name_variants(bronze: DataFrame) -> DataFrame:
    """Raw spellings that differ only in case, white space or accents."""
    names = (bronze.where(F.col("BRAND_NM").isNotNull())
             .groupBy("BRAND_NM").agg(F.count(F.lit(1)).alias("n")))
    normalized = F.upper(text.strip_accents(text.collapse_whitespace(F.col("BRAND_NM"))))
    grouped = (names.withColumn("normalized_name", normalized)
               .groupBy("normalized_name")
               .agg(F.count(F.lit(1)).alias("n_variants"), F.sort_array(F.collect_list("BRAND_NM")).alias("variants"),
                    F.sum("n").alias("n_lines")))
    return grouped.where(F.col("n_variants") >= 2).select(
        "normalized_name", F.col("n_variants").cast("bigint"), "variants", F.col("n_lines").cast("bigint"))


def brand_preview(brand_members: DataFrame, n: int = 5) -> DataFrame:
    order = [F.asc_nulls_first("CE_BRAND_FLVR"), F.asc_nulls_first("BRAND_NM")]
    top = ranking.global_top_n(brand_members, order, n)
    return top.select("rank", "CE_BRAND_FLVR", "BRAND_NM", "brand", "flavor")


def brand_code_fanout_report(bronze: DataFrame) -> DataFrame:
    per_pair = (bronze.groupBy("CE_BRAND_FLVR", "BRAND_NM")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("USD_VOLUME").alias("t")))
    per_code = (per_pair.groupBy("CE_BRAND_FLVR")
                .agg(F.count(F.lit(1)).alias("n_names"), F.sum("n").alias("n_lines"), F.sum("t").alias("t"))
                .where(F.col("n_names") > 1))
    extra = F.col("n_names") - 1
    return per_code.select("CE_BRAND_FLVR", F.col("n_names").cast("bigint"), F.col("n_lines").cast("bigint"),
                           (F.col("n_lines") * extra).cast("bigint").alias("extra_fact_rows"),
                           as_double(F.col("t") * extra).alias("extra_usd"))


def _loose_label(c):
    return F.upper(text.strip_whitespace(c))


def unmatched_channel_report(bronze: DataFrame, dim_channel: DataFrame) -> DataFrame:
    labels = broadcast_if_bounded(dim_channel.select("TRADE_CHNL_DESC"))
    per_label = (bronze.groupBy("TRADE_CHNL_DESC")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("USD_VOLUME").alias("t")))
    missing = per_label.join(labels, "TRADE_CHNL_DESC", "left_anti")
    loose = broadcast_if_bounded(dim_channel.select(_loose_label(F.col("TRADE_CHNL_DESC")).alias("loose"))
                                 .distinct().withColumn("hit", F.lit(True)))
    out = missing.join(loose, _loose_label(missing["TRADE_CHNL_DESC"]) == loose["loose"], "left")
    return out.select(F.col("TRADE_CHNL_DESC").alias("channel"), F.col("n_lines").cast("bigint"),
                      as_double("t").alias("total_sales_usd"),
                      F.coalesce(F.col("hit"), F.lit(False)).alias("near_match"))


def channel_lookup_conflicts(channel_bronze: DataFrame) -> DataFrame:
    pairs = channel_bronze.select("TRADE_CHNL_DESC", "TRADE_GROUP_DESC", "TRADE_TYPE_DESC").distinct()
    grouped = (pairs.groupBy(F.col("TRADE_CHNL_DESC").alias("channel"))
               .agg(F.count(F.lit(1)).alias("n_variants"),
                    F.sort_array(F.collect_set("TRADE_GROUP_DESC")).alias("groups"),
                    F.sort_array(F.collect_set("TRADE_TYPE_DESC")).alias("types"),
                    F.min(F.struct("TRADE_GROUP_DESC", "TRADE_TYPE_DESC")).alias("k")))
    return grouped.where(F.col("n_variants") > 1).select(
        "channel", F.col("n_variants").cast("bigint"), "groups", "types",
        F.col("k.TRADE_GROUP_DESC").alias("kept_group"), F.col("k.TRADE_TYPE_DESC").alias("kept_type"))


def cleaning_audit_channel(lookup_lines: DataFrame, file_col: str = "input_file") -> DataFrame:
    lines = cleaning.nullify_tokens(cleaning.normalize_columns(lookup_lines.drop(file_col)))
    cols = lines.columns
    rows_in = lines.agg(F.count(F.lit(1))).scalar()
    distinct = lines.distinct()
    fills = distinct.agg(F.count(F.lit(1)).alias("rows_out"),
                         *[F.count_if(F.col(c).isNull()).alias(f"filled_{k}")
                           for c, k in zip(cols, ["channel", "group", "type"])])
    out = fills.withColumn("rows_in", rows_in)
    return out.select(
        "rows_in", (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"), "rows_out",
        F.try_divide(F.col("rows_out") * 100.0, F.col("rows_in")).alias("pct_kept"),
        "filled_channel", "filled_group", "filled_type")


def cleaning_audit_sales(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """What cleaning did: rows in and out, empty rows, fills, bad amounts and dates,
    repeated rows. `lines` are the tokenized routed lines."""
    kept = ~F.col(EMPTY)
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(EMPTY)).alias("empty_rows"),
        *[F.count_if(kept & F.col(c).isNull()).alias(f"filled_{k}")
          for c, k in [("DATE", "date"), ("CE_BRAND_FLVR", "code"), ("BTLR_ORG_LVL_C_DESC", "distributor"),
                       ("TRADE_CHNL_DESC", "channel")]],
        F.count_if(kept & parse.amount_is_bad(F.col("VOLUME"))).alias("bad_amounts"),
        F.count_if(kept & parse.date_value(F.col("DATE")).isNull()).alias("bad_dates"))
    # Rows are told apart by a digest of their values, so that not whole rows are shuffled.
    row = F.to_json(F.struct(*[F.col(c) for c in bronze.columns if c != "LOADED_AT"]), {"ignoreNullFields": "false"})
    distinct_rows = bronze.select(F.unhex(F.sha2(row, 256)).alias("row")).distinct().agg(F.count(F.lit(1))).scalar()
    out = counts.withColumn("distinct_rows", distinct_rows)
    rows_out = F.col("rows_in") - F.col("empty_rows")
    return out.select(
        F.col("rows_in").cast("bigint"), F.col("empty_rows").cast("bigint"), rows_out.cast("bigint").alias("rows_out"),
        F.try_divide(rows_out * 100.0, F.col("rows_in")).alias("pct_kept"),
        *[F.col(f"filled_{k}").cast("bigint") for k in ["date", "code", "distributor", "channel"]],
        F.col("bad_amounts").cast("bigint"), F.col("bad_dates").cast("bigint"),
        (rows_out - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def null_profile(df: DataFrame, stage: str, all_columns: bool = False) -> DataFrame:
    """Null count and percentage of every column that has nulls (or of all columns), in one aggregation."""
    return _stacked_nulls(df.agg(*_null_counts(df.columns)), df.columns, stage, all_columns)


def _null_counts(columns: list[str]) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), *(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns))]


def _stacked_nulls(counts: DataFrame, columns: list[str], stage: str, all_columns: bool) -> DataFrame:
    stacked = counts.where("_rows > 0").select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)])).alias("s"))
    return stacked.where((F.col("s.null_count") > 0) | F.lit(all_columns)).select(
        F.lit(stage).alias("stage"), F.col("s.column_name").alias("column_name"),
        F.col("s.null_count").cast("bigint").alias("null_count"),
        (F.col("s.null_count") * 100.0 / F.col("_rows")).alias("null_pct"),
        F.col("_rows").cast("bigint").alias("rows"), F.lit(len(columns)).cast("bigint").alias("columns"))


class ObservedNulls:
    """Counts the nulls of rows while another job reads them, so that they need not be read again."""

    def __init__(self, df: DataFrame, *left_out: str) -> None:
        self.columns = [c for c in df.columns if c not in ("input_file", *left_out)]
        self.counts = Observation()
        self.rows = cleaning.nullify_tokens(df, self.columns).observe(self.counts, *_null_counts(self.columns))

    def profile(self, spark: SparkSession, stage: str, all_columns: bool = False) -> DataFrame:
        """The profile of the rows, once a job has read them all."""
        counts = spark.createDataFrame([tuple(self.counts.get.values())], ", ".join(f"{c} long" for c in self.counts.get))
        return _stacked_nulls(counts, self.columns, stage, all_columns)


def null_profile_channel(lookup_lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """The null profile of every lookup column before repeats are removed and nulls filled, and after."""
    return null_profile(raw_stage_lines(lookup_lines), "raw", True).unionByName(null_profile(bronze, "bronze", True))


def raw_stage_lines(routed: DataFrame, file_col: str = "input_file") -> DataFrame:
    """Routed lines with their original headers and null tokens as null; no file column."""
    df = routed.drop(file_col)
    return cleaning.nullify_tokens(df)


def measure_stats(named: list[tuple[str, DataFrame]], col: str = "USD_VOLUME") -> DataFrame:
    parts = [df.agg(F.min(col).cast("double").alias("min_usd"), F.max(col).cast("double").alias("max_usd"),
                    F.avg(col).cast("double").alias("mean_usd")).select(F.lit(name).alias("table_name"), "*")
             for name, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_distinct_region_keys(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("region_id").cast("bigint").alias("n_region_keys"))


def fact_dimension_integrity(fact: DataFrame, dims: list[tuple[str, DataFrame]],
                             rows_col: str | None = None) -> DataFrame:
    """Null and orphan foreign keys per key column. The fact is first reduced to one row
    per key value with its row count (`rows_col` holds row counts when the fact is
    already summarized), so the membership joins are small."""
    weight = F.col(rows_col) if rows_col else F.lit(1)
    parts = []
    for key, dim in dims:
        per_key = fact.groupBy(key).agg(F.sum(weight).alias("n"))
        members = dim.select(key).distinct().withColumn("_hit", F.lit(True))
        joined = per_key.join(members, key, "left")
        parts.append(joined.agg(
            F.lit(key).alias("key_column"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("_hit").isNull(), F.col("n"))),
                       F.lit(0)).cast("bigint").alias("orphan_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_bronze_fact(bronze: DataFrame, fact: DataFrame, rows_col: str | None = None) -> DataFrame:
    """Row counts and exact amount totals of bronze and the fact, and their differences
    (the brand fan-out). `rows_col` names the row counts of a summarized fact."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"),
                   F.coalesce(F.sum("USD_VOLUME"), F.lit(0)).cast("decimal(38,4)").alias("bronze_usd"))
    fact_rows = F.sum(rows_col) if rows_col else F.count(F.lit(1))
    out = b.withColumns({
        "fact_rows": fact.agg(F.coalesce(fact_rows, F.lit(0))).scalar(),
        "fact_usd": fact.agg(F.coalesce(F.sum("USD_VOLUME"), F.lit(0)).cast("decimal(38,4)")).scalar()})
    return out.select(
        F.col("bronze_rows").cast("bigint"), "bronze_usd", F.col("fact_rows").cast("bigint"), "fact_usd",
        (F.col("fact_rows") - F.col("bronze_rows")).cast("bigint").alias("fanout_rows"),
        (F.col("fact_usd") - F.col("bronze_usd")).cast("decimal(38,4)").alias("fanout_usd"))


def fact_measures_from_summary(bronze: DataFrame, summary: DataFrame) -> DataFrame:
    """Amount min, max and mean over the fan-out fact's rows, from bronze and the fact
    summary: fan-out only repeats lines, so min and max are bronze's, and the mean is the
    summary's amount total over its row total."""
    extremes = bronze.agg(F.min("USD_VOLUME").cast("double").alias("min_usd"),
                          F.max("USD_VOLUME").cast("double").alias("max_usd"))
    mean = summary.agg(F.try_divide(F.sum("USD_VOLUME").cast("double"), F.sum("n_rows").cast("double"))).scalar()
    return extremes.select(F.lit("fact_sales").alias("table_name"), "min_usd", "max_usd", mean.alias("mean_usd"))


QUARANTINE_COLUMNS = ["INPUT_FILE", "DATE", "CE_BRAND_FLVR", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC", "VOLUME"]


def with_reasons(lines: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Non-empty tokenized lines with the sorted list of checks each fails."""
    labels = broadcast_if_bounded(dim_channel.select("TRADE_CHNL_DESC").withColumn("_known", F.lit(True)))
    df = lines.where(~F.col(EMPTY)).join(labels, "TRADE_CHNL_DESC", "left")
    checks = [
        ("bad_amount", parse.amount_is_bad(F.col("VOLUME"))),
        ("bad_date", F.col("DATE").isNotNull() & parse.date_value(F.col("DATE")).isNull()),
        ("missing_amount", F.col("VOLUME").isNull()),
        ("missing_code", F.col("CE_BRAND_FLVR").isNull()),
        ("missing_date", F.col("DATE").isNull()),
        ("missing_distributor", F.col("BTLR_ORG_LVL_C_DESC").isNull()),
        ("unknown_channel", F.col("_known").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons).drop("_known")


def quarantine_invalid_sales(lines: DataFrame, dim_channel: DataFrame) -> DataFrame:
    checked = with_reasons(lines, dim_channel)
    return checked.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons")


def header_report(named_columns: list[tuple[str, list[str]]]) -> list[tuple[str, str, int, str]]:
    """(table, source column, 1-based position, normalized name) for every column; raises
    HeaderError if any table's normalized names are empty or repeat."""
    rows = []
    for table, columns in named_columns:
        names = cleaning.normalized_names(columns)
        rows.extend((table, c, i + 1, n) for i, (c, n) in enumerate(zip(columns, names)))
    return rows


def quarantine_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines per reason (a line with several reasons counts under each)."""
    return (quarantined.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines")))
