"""Mix sources to target weights that change during training, and give each document its place in the training order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a source are dealt to this many slices, so that no task numbers a whole source.
SLICES = 4096
EVERYTHING = (Window.unboundedPreceding, Window.unboundedFollowing)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple, drifts: tuple, volume: float, most_repeats: int) -> DataFrame:
    """Adds `target` and `drift` to (source, source_size), which has a row for each source.

    Sources in code point order, null last, get `weights` and `drifts` in turn. Together they get
    `volume` times all words, by weight; what a source would get beyond `most_repeats`
    times its size goes to the others by weight, until no source is above. So every target is the lesser of
    its source's bound and one common level times its weight; the level follows from sources sorted by bound by weight.
    """
    turn = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("rank") % len(values) + 1).cast("int"))
    by_bound = Window.orderBy("full_at", "rank")
    ranked = (sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", turn(weights)).withColumn("drift", turn(drifts))
              .withColumn("bound", F.col("source_size") * float(most_repeats))
              .withColumn("full_at", F.col("bound") / F.col("weight")))
    levels = (ranked.withColumn("all_words", F.sum("source_size").over(Window.rowsBetween(*EVERYTHING)))
              .withColumn("full_before", F.coalesce(F.sum("bound").over(by_bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(by_bound.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("all_words") * float(min(volume, most_repeats)) - F.col("full_before")) / F.col("weight_left")))
    open_level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(Window.rowsBetween(*EVERYTHING))
    target = F.least("bound", F.coalesce(open_level["level"], F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"), "drift")


def training_position(part: Column, drift: Column) -> Column:
    """The time from 0 to 1 at which a source has given `part` of its target.

    The source's weight at time t is proportional to 1 + drift * (2 t - 1), so by then it has given
    t + drift * (t * t - t) of its target; this is that quadratic's inverse.
    """
    rest = 1 - drift
    return F.when(part <= 0, 0.0).otherwise(2 * part / (rest + F.sqrt(rest * rest + 4 * drift * part)))


def mix_sources(documents: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                weights: tuple = (5, 2, 1), drifts: tuple = (-0.5, 0.0, 0.5), volume: float = 1.5,
                most_repeats: int = 2, slices: int = SLICES) -> DataFrame:
    """Each row of `documents` as the struct `document`, with `size`, `source_size`, `target`, `taken` and `passes`.

    `size` counts a document's words. A source's documents stand in a random order that is the same in each run. The mix goes through
    them, again from the start if need be, until it has the words of the source's target; so only the last
    document that it reaches can be taken in part. `passes` lists the (position, words) of each
    time that the document is taken, `taken` sums its words. Positions run from 0 to 1 over the training, and sources with a
    negative drift come early, those with a positive one late. Documents without words are never taken.
    A null source is a source of its own; equal rows count as separate documents.
    """
    rows = documents.select(F.struct("*").alias("document"), F.col(source).alias("source"), size.alias("size"), F.col(key).alias("key"))
    rows = rows.withColumn("order", F.xxhash64("key", "size", F.lit("order"))).withColumn("slice", F.pmod("order", F.lit(slices)))
    by_slice = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    targets = source_targets(sizes, weights, drifts, volume, most_repeats)
    plan = starts.alias("a").join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select(
        F.col("a.source").alias("of"), F.col("slice").alias("part"), "slice_start", "source_size", "target", "drift")

    before = Window.partitionBy("source", "slice").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))))
    begins = [F.col("slice_start") + F.col("ahead") + F.col("source_size") * n for n in range(most_repeats)]
    wanted = F.round("target").cast("long")
    passes = F.array(*[F.struct(training_position(F.try_divide(b, F.col("target")), F.col("drift")).alias("position"),
                                F.greatest(F.lit(0), F.least(F.col("size"), wanted - b)).alias("words")) for b in begins])
    return placed.select("document", "size", "source_size", "target", F.filter(passes, lambda p: p["words"] > 0).alias("passes")).select(
        "document", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"), "passes")


def training_order(mixed: DataFrame) -> DataFrame:
    """The mixed documents as rows of their own for each time that they are taken, sorted by position.

    A document that is taken in part stands in the order whole if at least half of its words are taken, else not at all.
    """
    taken = mixed.select("document", "size", F.explode("passes").alias("pass")).where(2 * F.col("pass.words") >= F.col("size"))
    return taken.orderBy("pass.position").select("document.*")
