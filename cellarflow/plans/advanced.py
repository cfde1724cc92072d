"""Jobs built on graph, order-statistic, sampling and similarity operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.operators import analytics, graph, sampling, similarity, stats
from cellarflow.plans.layers import Layers

AUDIT_COLUMNS = ["INPUT_FILE", "DATE", "CE_BRAND_FLVR", "BTLR_ORG_LVL_C_DESC", "TRADE_CHNL_DESC", "USD_VOLUME"]


def brand_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand codes grouped into families connected through shared normalized names."""
    return graph.brand_code_families(Layers(spark, data_dir).sales_bronze)


def amount_outliers_by_brand_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose amount is extreme for their brand code and channel (robust z-score)."""
    flagged = Layers(spark, data_dir).sales_flagged
    lines = flagged.where(F.col("VOLUME").isNotNull() & ~F.col("AMOUNT_INVALID"))
    out = stats.robust_outliers(lines.select("INPUT_FILE", "CE_BRAND_FLVR", "TRADE_CHNL_DESC", "USD_VOLUME"),
                                ["CE_BRAND_FLVR", "TRADE_CHNL_DESC"], "USD_VOLUME")
    return out.select("INPUT_FILE", "CE_BRAND_FLVR", "TRADE_CHNL_DESC", F.col("USD_VOLUME").cast("double"),
                      F.col("median").cast("double"), F.col("mad").cast("double"), "robust_z")


def stratified_audit_sample(spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A reproducible 1% sample of cleaned lines per distributor (at least one line each)."""
    bronze = Layers(spark, data_dir).sales_bronze
    content = [c for c in bronze.columns if c != "LOADED_AT"]
    sample = sampling.stratified_sample(bronze, "BTLR_ORG_LVL_C_DESC", fraction, seed, content)
    return sample.select(*AUDIT_COLUMNS)


def brand_mix_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distributor, the five with the most similar brand sales mix (cosine)."""
    bronze = Layers(spark, data_dir).sales_bronze
    vectors = analytics.brand_totals(bronze, distributor=F.col("BTLR_ORG_LVL_C_DESC"))
    return similarity.top_k_cosine_peers(vectors, "distributor", "brand", "t", 5)
