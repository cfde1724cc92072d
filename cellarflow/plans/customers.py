"""Jobs about outlets and their purchases, and about how reported totals changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarflow.functions import calendar
from cellarflow.operators import purchases
from cellarflow.plans.incremental import routed_sales_files
from cellarflow.plans.layers import Layers
from cellarflow.sources import tables


def brands_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which brands are on the same invoice, how often, and how much more often than by chance."""
    return purchases.bought_together(purchases.brand_purchases(Layers(spark, data_dir).sales_bronze, "INVOICE_NO"))


def outlet_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the outlets that first bought in a given month, how many buy again in each later month."""
    return purchases.cohort_retention(Layers(spark, data_dir).sales_flagged)


def outlet_brand_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five brands for each outlet that it doesn't buy yet, learned from what similar outlets buy."""
    found = purchases.recommended_brands(purchases.brand_purchases(Layers(spark, data_dir).sales_bronze, "OUTLET_CD"))
    return found.withColumnRenamed("buyer", "outlet")


def sales_restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales month's total as it was known at the end of every month in which lines for it arrived; files delivered again don't count."""
    files = routed_sales_files(tables.landing_objects(spark, data_dir))
    copies = Window.partitionBy(F.coalesce("content_md5", F.concat(F.lit("path "), "path"))).orderBy("landed_at", "path")
    first = files.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    day = calendar.utc_day(F.col("landed_at"), spark.conf.get("spark.sql.session.timeZone"))
    return purchases.restated_totals(Layers(spark, data_dir).sales_flagged, first, day)
