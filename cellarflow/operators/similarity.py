"""Cosine similarity of sparse vectors, exact, without a cross join.

Vectors are (entity, dimension, value) rows, one per entity and dimension. Dot products
are a matrix product in blocks: entities and dimensions are numbered and cut into blocks
of fixed size, each task multiplies one pair of entity blocks over one block of
dimensions, and the products are added up. So memory per task is bounded, and a
dimension that every entity has costs no more than any other. Pairs sharing no dimension
have similarity 0; they are added only for entities with too few positive peers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarflow.config import stored_once
from cellarflow.operators import ranking
from cellarflow.operators.ranking import numbered

#: Entities, and dimensions, in a block.
BLOCK = 1024


def pair_dot_products(vec: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, p, dot) for every ordered pair of distinct entities sharing a dimension."""
    entities, dimensions = numbered(vec, "e"), numbered(vec, "d")
    cells = vec.join(entities, "e").join(dimensions, "d").select(
        F.floor(F.col("e_number") / block).alias("of"), F.floor(F.col("d_number") / block).alias("over"),
        (F.col("e_number") % block).alias("i"), (F.col("d_number") % block).alias("k"), "v")
    blocks = cells.agg(F.coalesce(F.max("of"), F.lit(0))).scalar()
    # Every block of entities meets itself and the later ones.
    left = cells.select(F.explode(F.sequence("of", blocks)).alias("other"), "*").select(F.col("of").alias("a"), F.col("other").alias("b"), "over", "i", "k", "v")
    right = cells.select(F.explode(F.sequence(F.lit(0).cast("long"), "of")).alias("first"), "*").select(
        F.col("first").alias("a2"), F.col("of").alias("b2"), F.col("over").alias("over2"), *(F.col(c).alias(f"{c}2") for c in "ikv"))

    def multiply(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = key[:2] if len(left) else (0, 0)
        matrices, shared = [], []
        for side in (left.values, right.values):  # the last three columns are the place in the block, and the value
            matrix = np.zeros((block, block))
            matrix[side[:, -3].astype(int), side[:, -2].astype(int)] = side[:, -1]
            matrices.append(matrix)
            shared.append((matrix != 0).astype(np.float32))
        x, y = np.nonzero(shared[0] @ shared[1].T)
        dots, later = (matrices[0] @ matrices[1].T)[x, y], (a < b) | (x < y)
        return pd.DataFrame({"x": a * block + x[later], "y": b * block + y[later], "dot": dots[later]})

    products = left.groupBy("a", "b", "over").cogroup(right.groupBy("a2", "b2", "over2")).applyInPandas(multiply, "x long, y long, dot double")
    sums = products.groupBy("x", "y").agg(F.sum("dot").alias("dot"))
    name = lambda number, alias: entities.select(F.col("e_number").alias(number), F.col("e").alias(alias))
    pairs = sums.join(name("x", "a"), "x").join(name("y", "p"), "y").select("a", "p", "dot")
    return pairs.unionByName(pairs.select(F.col("p").alias("a"), F.col("a").alias("p"), "dot"))


def top_k_cosine_peers(vectors: DataFrame, entity: str, dim: str, value: str, k: int = 5, block: int = BLOCK) -> DataFrame:
    """Each entity's `k` most similar others, ties by name; entities whose values are all 0 take no part.

    The vectors are stored first: numbering, norms and products all read them, and what they come from may be long to work out."""
    vec = stored_once(vectors.select(F.col(entity).alias("e"), F.col(dim).alias("d"), F.col(value).cast("double").alias("v")).where("v != 0"), "vectors")
    norms = vec.groupBy("e").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))
    dots = pair_dot_products(vec, block)
    na = norms.select(F.col("e").alias("a"), F.col("norm").alias("na"))
    np_ = norms.select(F.col("e").alias("p"), F.col("norm").alias("np"))
    sims = dots.join(na, "a").join(np_, "p").select("a", "p", (F.col("dot") / (F.col("na") * F.col("np"))).alias("similarity")).checkpoint()
    # An entity with too few positive peers gets those with the least names among the ones it shares nothing with.
    met = sims.groupBy("a").agg(F.count("*").alias("met"), F.count_if(F.col("similarity") > 0).alias("positive"))
    lacking = norms.select(F.col("e").alias("a")).join(met, "a", "left").fillna(0).where(F.col("positive") < k)
    most = lacking.agg(F.max("met")).first()[0]
    named = norms.select(F.col("e").alias("p")).orderBy("p").limit(0 if most is None else k + most + 1)
    named = named.withColumn("place", F.row_number().over(Window.orderBy("p")))
    reach = lacking.select("a", F.explode(F.sequence(F.lit(1), (F.col("met") + k + 1).cast("int"))).alias("place"))
    zeros = reach.join(named, "place").where("a != p").join(sims, ["a", "p"], "left_anti").select("a", "p", F.lit(0.0).alias("similarity"))
    top = ranking.top_n_per_group(sims.unionByName(zeros), ["a"], [F.desc("similarity"), F.asc("p")], k)
    return top.select(F.col("a").alias(entity), "rank", F.col("p").alias("peer"), "similarity")
