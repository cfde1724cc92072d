"""Tests of the keys that the table catalog declares, by one job for all tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The identifier of each table, and the keys by which the fact refers to other tables.
IDENTIFIERS = {"dim_brand": "brand_id", "dim_distributor": "distributor_id", "dim_region": "region_id", "dim_channel": "channel_id", "dim_date_daily": "date_id", "fact_sale_ids": "sale_id"}
REFERENCES = {"fact_sale_ids": {"brand_id": "dim_brand", "distributor_id": "dim_distributor", "region_id": "dim_region", "channel_id": "dim_channel", "date_id": "dim_date_daily"}}


def check_keys(tables: dict[str, DataFrame], identifiers: dict[str, str] = IDENTIFIERS, references: dict[str, dict[str, str]] = REFERENCES) -> DataFrame:
    """One row for each declared key and test: identifiers are present and unique, references are found in the table they name. Null references pass.

    Every table is read once. One aggregation counts, for each value of an identifier, the rows that have it and those that refer to it by each key.
    """
    spark = next(iter(tables.values())).sparkSession
    uses = {name: [(name, column)] for name, column in identifiers.items()}  # the identifier itself, then the keys that refer to it
    for name, columns in references.items():
        for column, target in columns.items():
            uses[target].append((name, column))

    def values(name: str) -> DataFrame:
        keys = [F.struct(F.lit(target).alias("target"), F.lit(place).alias("place"), F.col(column).cast("string").alias("value"))
                for target, of in uses.items() for place, (table, column) in enumerate(of) if table == name]
        return tables[name].select(F.explode(F.array(*keys)).alias("k")).select("k.*")

    places = range(max(map(len, uses.values())))
    counts = reduce(DataFrame.unionByName, map(values, identifiers)).groupBy("target", "value").agg(*(F.count_if(F.col("place") == i).alias(f"n{i}") for i in places))
    known = F.col("value").isNotNull()
    failing = [(0, "not_null", ~known), (0, "unique", known & (F.col("n0") > 1)), *((i, "foreign_key", known & (F.col("n0") == 0)) for i in places[1:])]
    sums = counts.groupBy("target").agg(*(F.struct(F.lit(i).alias("place"), F.lit(test).alias("test"), F.sum(f"n{i}").alias("n_rows"), F.sum(F.when(fails, F.col(f"n{i}"))).alias("n_failing")).alias(f"{test}{i}")
                                          for i, test, fails in failing))
    results = sums.select("target", F.explode(F.array(*(f"{test}{i}" for i, test, _ in failing))).alias("r")).select("target", "r.*")
    declared = [(table, column, test, target, i) for target, of in uses.items() for i, (table, column) in enumerate(of) for test in (["foreign_key"] if i else ["not_null", "unique"])]
    tests = spark.createDataFrame(declared, "table_name string, column_name string, test string, target string, place int")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return tests.join(results, ["target", "place", "test"], "left").select(
        "table_name", "column_name", "test", zero("n_rows"), zero("n_failing"), (F.coalesce("n_failing", F.lit(0)) == 0).alias("passed"))
