"""What outlets buy: brands on the same invoice, outlets that keep buying, and brands that an outlet might buy next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.config import ensure_checkpoint_dir
from cellarflow.functions import text
from cellarflow.operators.ranking import numbered


def brand_purchases(bronze: DataFrame, buyer: str) -> DataFrame:
    """(buyer, brand) for every line with both; lines without a usable brand name are left out."""
    brand, _ = text.brand_and_flavor(F.col("BRAND_NM"))
    return bronze.where(F.col(buyer).isNotNull()).select(F.col(buyer).alias("buyer"), brand.alias("brand")).where(F.col("brand") != text.UNKNOWN)


def bought_together(purchases: DataFrame) -> DataFrame:
    """How many buyers have both brands of each pair, and how many times as often as by chance.

    Each buyer's different brands are one basket, and equal baskets are counted once. A basket is dealt out brand by brand before its pairs are
    formed, so one with very many brands is spread over tasks; pairs are summed in each task first, so only sums are shuffled.
    """
    baskets = purchases.distinct().groupBy("buyer").agg(F.sort_array(F.collect_list("brand")).alias("brands")).groupBy("brands").agg(F.count("*").alias("n"))
    heads = baskets.select("n", F.posexplode("brands").alias("at", "brand"), "brands")
    sums = heads.select("brand", "n").groupBy("brand").agg(F.sum("n").alias("invoices"))
    rest = heads.select("n", F.col("brand").alias("brand_a"), F.slice("brands", F.col("at") + 2, F.size("brands")).alias("others")).where(F.size("others") > 0)
    pairs = rest.repartition(F.xxhash64("brand_a", "others")).select("n", "brand_a", F.explode("others").alias("brand_b"))
    together = pairs.groupBy("brand_a", "brand_b").agg(F.sum("n").alias("n_invoices"))
    side = lambda x: sums.select(F.col("brand").alias(f"brand_{x}"), F.col("invoices").alias(f"invoices_{x}"))
    everyone = baskets.agg(F.sum("n")).scalar().cast("double")
    return together.join(side("a"), "brand_a").join(side("b"), "brand_b").select(
        "brand_a", "brand_b", "n_invoices", "invoices_a", "invoices_b",
        (F.col("n_invoices") * everyone / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift"))


def cohort_retention(bronze: DataFrame) -> DataFrame:
    """Of the outlets that first bought in a month, how many buy in each later month. Lines without an outlet or a real date don't count."""
    month = F.year("DATE") * 12 + F.month("DATE") - 1
    active = bronze.where(F.col("OUTLET_CD").isNotNull() & ~F.col("DATE_DEFAULTED")).select("OUTLET_CD", month.alias("month")).distinct()
    # An outlet has a month number for each month of trading at most.
    outlets = active.groupBy("OUTLET_CD").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))
    counts = outlets.select("cohort", F.explode("months").alias("month")).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(F.count("*").alias("n_active"))
    size = F.max("n_active").over(Window.partitionBy("cohort"))  # all are active in their first month
    return counts.select(F.floor(F.col("cohort") / 12).alias("cohort_year"), (F.col("cohort") % 12 + 1).cast("bigint").alias("cohort_month"), F.col("since").cast("bigint").alias("months_since"),
                         size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("retention"))


def recommended_brands(purchases: DataFrame, n: int = 5, rank: int = 8, rounds: int = 10, doubt: float = 2.0, trust: float = 5.0, seed: int = 7) -> DataFrame:
    """(buyer, rank, brand, score): the `n` best brands that each buyer doesn't buy yet.

    How often a buyer bought a brand says how sure it is to like it, and brands it never bought count as weak dislikes; buyers and brands get factors whose
    products come near to that. Brand factors are sent to every task: their number is the catalog's, not that of sales. Buyers of all brands get none.
    """
    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)
    # Both are read several times, so they are kept instead of being made from all lines again.
    counts = purchases.groupBy("buyer", "brand").agg(F.log1p(F.count("*")).cast("float").alias("weight")).checkpoint()
    buyers, brands = numbered(counts, "buyer"), numbered(counts, "brand")
    ratings = counts.join(buyers, "buyer").join(F.broadcast(brands), "brand").select("buyer", "buyer_number", "brand_number", "weight").checkpoint()
    if ratings.isEmpty():
        return spark.createDataFrame([], "buyer string, rank int, brand string, score double")
    model = ALS(userCol="buyer_number", itemCol="brand_number", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=rounds, regParam=doubt, alpha=trust, seed=seed).fit(ratings)
    known = model.itemFactors.join(brands, F.col("id") == F.col("brand_number")).select("brand_number", "brand", "features").toPandas().sort_values("brand_number")
    shared = spark.sparkContext.broadcast((known.brand.to_numpy(), known.brand_number.to_numpy(), np.stack(known.features.to_numpy()).astype(np.float32)))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, numbers, factors = shared.value
        for rows in batches:
            scores = np.stack(rows.features.to_numpy()).astype(np.float32) @ factors.T
            each = np.arange(len(rows))
            scores[np.repeat(each, rows.bought.str.len()), np.searchsorted(numbers, np.concatenate(rows.bought.to_numpy()))] = -np.inf
            order = np.empty((len(rows), min(n, len(names))), int)
            top = np.empty(order.shape, np.float32)
            for i in range(order.shape[1]):  # a few times the best is much less work than sorting all
                order[:, i] = scores.argmax(axis=1)
                top[:, i] = scores[each, order[:, i]]
                scores[each, order[:, i]] = -np.inf
            found = pd.DataFrame({"buyer": np.repeat(rows.buyer.to_numpy(), order.shape[1]), "rank": np.tile(np.arange(1, order.shape[1] + 1), len(rows)), "brand": names[order].ravel(), "score": top.ravel().astype(float)})
            yield found[np.isfinite(found.score)]

    owned = ratings.groupBy("buyer", "buyer_number").agg(F.collect_list("brand_number").alias("bought"))
    return owned.join(model.userFactors, F.col("buyer_number") == F.col("id")).select("buyer", "bought", "features").mapInPandas(best, "buyer string, rank int, brand string, score double")


def restated_totals(bronze: DataFrame, landing: DataFrame, landed_day: Column) -> DataFrame:
    """How each sales month's total grew with the months in which files arrived. Lines without a real date don't count.

    `landing` has one row (path) for each file that counts; `landed_day` is the day on which it arrived.
    """
    known = landing.select(F.col("path").alias("INPUT_FILE"), F.year(landed_day).alias("known_year"), F.month(landed_day).alias("known_month"))
    per_file = bronze.where(~F.col("DATE_DEFAULTED")).groupBy("INPUT_FILE", F.year("DATE").alias("sales_year"), F.month("DATE").alias("sales_month")).agg(
        F.count("*").alias("n_lines"), F.sum("USD_VOLUME").alias("total"))
    months = ["sales_year", "sales_month", "known_year", "known_month"]
    sums = per_file.join(known, "INPUT_FILE").groupBy(months).agg(F.sum("n_lines").alias("n_lines"), F.sum("total").cast("decimal(38,4)").alias("new_sales_usd"))
    so_far = Window.partitionBy("sales_year", "sales_month").orderBy("known_year", "known_month")
    return sums.select(*(F.col(m).cast("bigint").alias(m) for m in months), "n_lines", "new_sales_usd", F.sum("new_sales_usd").over(so_far).cast("decimal(38,4)").alias("known_sales_usd"))
