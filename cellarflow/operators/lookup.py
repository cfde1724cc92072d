"""Channel lookup versions: comparing two versions and building a type-2 history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarflow.operators import cleaning


def reduced_versions(version_lines: DataFrame, run_ts: datetime, file_col: str = "input_file") -> DataFrame:
    """Each lookup file cleaned as the bronze lookup and reduced as the channel
    dimension: one (group, type) per exact label and file."""
    df = cleaning.nullify_tokens(cleaning.normalize_columns(version_lines))
    file_name = file_col.upper()
    df = df.distinct().fillna("UNKNOWN", subset=cleaning.LOOKUP_COLUMNS)
    kept = (df.groupBy(F.col(file_name).alias("version"), "TRADE_CHNL_DESC")
            .agg(F.min(F.struct("TRADE_GROUP_DESC", "TRADE_TYPE_DESC")).alias("k")))
    return kept.select("version", F.col("TRADE_CHNL_DESC").alias("channel"),
                       F.col("k.TRADE_GROUP_DESC").alias("trade_group"), F.col("k.TRADE_TYPE_DESC").alias("trade_type"))


def version_diff(reduced: DataFrame) -> DataFrame:
    """Labels added, removed or regrouped between the two greatest versions."""
    latest = (reduced.select("version").distinct()
              .withColumn("pos", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("version"))))
              .where(F.col("pos") <= 2))
    both = reduced.join(F.broadcast(latest), "version")
    n_versions = latest.agg(F.count(F.lit(1))).scalar()
    newer = both.where(F.col("pos") == 1).select("channel", F.col("trade_group").alias("new_group"),
                                                 F.col("trade_type").alias("new_type"))
    older = both.where(F.col("pos") == 2).select("channel", F.col("trade_group").alias("old_group"),
                                                 F.col("trade_type").alias("old_type"))
    joined = older.join(newer, "channel", "full").where(n_versions == 2)
    change = (F.when(F.col("old_group").isNull(), "added").when(F.col("new_group").isNull(), "removed")
              .when((F.col("old_group") != F.col("new_group")) | (F.col("old_type") != F.col("new_type")), "changed"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("channel", "change", "old_group", "old_type", "new_group", "new_type"))


def scd2_history(reduced: DataFrame, version_times: DataFrame) -> DataFrame:
    """Type-2 history: consecutive versions with the same (group, type) of a label form
    one row, valid from the first such version until the next version where the label
    changes or is absent.

    Versions are ordered by path and effective from their landing time. A label's state
    per version is compared with the previous version (absence included), so each row
    starts where the state changes; the row ends at the next start of that label or at
    the next version where it is absent."""
    versions = (version_times.withColumn("vpos", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy("version"))))
    states = reduced.join(F.broadcast(versions), "version")
    label_w = Window.partitionBy("channel").orderBy("vpos")
    prev_pos = F.lag("vpos").over(label_w)
    prev_state = F.lag(F.struct("trade_group", "trade_type")).over(label_w)
    starts = (states.withColumn("prev_pos", prev_pos).withColumn("prev_state", prev_state)
              .where(F.col("prev_pos").isNull() | (F.col("prev_pos") != F.col("vpos") - 1)
                     | (F.col("prev_state") != F.struct("trade_group", "trade_type"))))
    # End of a run: the first later version where the label is absent or starts anew.
    present = states.select("channel", "vpos")
    last_present = (present.withColumn("grp", F.col("vpos") - F.row_number().over(label_w)))
    run_end = last_present.groupBy("channel", "grp").agg(F.min("vpos").alias("run_first"), F.max("vpos").alias("run_last"))
    starts = starts.join(run_end, (starts["channel"] == run_end["channel"]) & (starts["vpos"] >= run_end["run_first"])
                         & (starts["vpos"] <= run_end["run_last"])).drop(run_end["channel"])
    next_start = F.lead("vpos").over(label_w)
    starts = starts.withColumn("next_start", next_start)
    end_pos = F.least(F.coalesce(F.col("next_start"), F.lit(1 << 30)), F.col("run_last") + 1)
    ends = starts.withColumn("end_pos", end_pos)
    vt = versions.select(F.col("vpos").alias("end_pos"), F.col("landed_at").alias("valid_to"))
    out = ends.join(F.broadcast(vt), "end_pos", "left")
    return out.select("channel", "trade_group", "trade_type", F.col("landed_at").alias("valid_from"),
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))


def lookup_paths_with_times(landing: DataFrame, versions: DataFrame) -> DataFrame:
    """Routed lookup versions with their landing time."""
    return (versions.select("version").distinct()
            .join(landing.select(F.col("path").alias("version"), "landed_at"), "version", "left"))



HISTORY_SCHEMA = ("channel string, trade_group string, trade_type string, valid_from timestamp, "
                  "valid_to timestamp, is_current boolean")


def merge_version(history: DataFrame, version: DataFrame, effective: datetime) -> DataFrame:
    """Merge one new lookup version (channel, trade_group, trade_type) effective at
    `effective` into a type-2 history.

    Current rows whose label is absent from the version or whose (group, type) changed
    are closed at `effective`; labels new or changed in the version open a current row.
    Unchanged current rows and all closed rows are kept as they are.
    """
    eff = F.lit(effective).cast("timestamp")
    current = history.where(F.col("is_current"))
    closed = history.where(~F.col("is_current"))
    v = version.select("channel", F.col("trade_group").alias("g"), F.col("trade_type").alias("t"))
    joined = current.join(v, "channel", "left")
    same = (F.col("g") == F.col("trade_group")) & (F.col("t") == F.col("trade_type"))
    kept = joined.where(F.coalesce(same, F.lit(False))).select(*current.columns)
    ended = (joined.where(~F.coalesce(same, F.lit(False)))
             .select("channel", "trade_group", "trade_type", "valid_from", eff.alias("valid_to"),
                     F.lit(False).alias("is_current")))
    unchanged = kept.select("channel", "trade_group", "trade_type")
    opened = (v.join(unchanged.select("channel"), "channel", "left_anti")
              .select("channel", F.col("g").alias("trade_group"), F.col("t").alias("trade_type"),
                      eff.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                      F.lit(True).alias("is_current")))
    return closed.unionByName(kept).unionByName(ended).unionByName(opened)


def sales_by_group_then_and_now(bronze: DataFrame, history: DataFrame, time_zone: str) -> DataFrame:
    """Sales per year by the group that each channel had on the sale date, and by its present one.

    Lines without a real date don't count. They are summed per channel and date first. A channel's history is a short list beside its sums, so no join
    on dates is needed. Sale dates are in UTC; `time_zone` is the session's.
    """
    utc = lambda c: F.to_utc_timestamp(F.col(c), time_zone).cast("timestamp_ntz")
    rows = F.collect_list(F.struct(utc("valid_from").alias("since"), utc("valid_to").alias("until"), "trade_group"))
    groups = history.groupBy("channel").agg(rows.alias("past"), F.max(F.when(F.col("is_current"), F.col("trade_group"))).alias("group_now"))
    sums = bronze.where(~F.col("DATE_DEFAULTED")).groupBy(F.col("TRADE_CHNL_DESC").alias("channel"), "DATE").agg(F.sum("USD_VOLUME").alias("total"), F.count("*").alias("n"))
    valid = F.filter("past", lambda g: (g.since <= F.col("DATE")) & (g.until.isNull() | (g.until > F.col("DATE"))))
    joined = sums.join(groups, "channel", "left").withColumn("group_then", F.array_max(valid)["trade_group"])
    return joined.groupBy(F.year("DATE").cast("bigint").alias("year"), "group_then", "group_now").agg(
        F.sum("total").cast("double").alias("total_sales_usd"), F.sum("n").alias("n_lines"))
