"""Find benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.operators.joins import broadcast_if_bounded

#: Words in a window. Windows start at every word, so a question's passage of so many words shares one wherever it stands.
WINDOW = 8
UNITS = ("mm|cm|m|km|in|ft|yd|mi|mg|g|kg|t|oz|lb|lbs|ml|l|gal|s|sec|min|h|hr|hrs|ms|km/h|mph|kmh|w|kw|v|hz|kb|mb|gb|°c|°f|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|met(?:er|re)s?|kilomet(?:er|re)s?|miles?|feet|inch(?:es)?|grams?|kilograms?|"
         "pounds?|ounces?|lit(?:er|re)s?|gallons?|dollars?|cents?|euros?|percent|%")
#: Typed placeholders, in the order in which they are put in. None holds or crosses white space, so words keep their places.
SLOTS = [
    (r"(?<=\d[\x20\x09-\x0D])(?i:" + UNITS + r")(?![\p{L}\p{N}])|(?<=\d)(?i:" + UNITS + r")(?![\p{L}\p{N}])|[$€£¥](?=\d)", "‹unit›"),
    (r"(?=\p{Lu})(?<=[\p{Ll}\p{N},;][\x20\x09-\x0D])\p{Lu}[\p{L}'’-]*", "‹name›"),
    (r"\d+(?:[.,:/]\d+)*", "‹number›"),
]


def words_of(text: Column) -> Column:
    """The words between white space; none for null and blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def template(text: Column) -> Column:
    """The text in lower case with placeholders for units, for names inside sentences, and for numbers."""
    (units, unit), (names, name), (numbers, number) = SLOTS
    measured = F.when(text.rlike(r"\d"), F.regexp_replace(text, units, unit)).otherwise(text)
    return F.lower(F.regexp_replace(F.regexp_replace(measured, names, name), numbers, number))


def once(value: Column) -> Column:
    """The value from a generator of one row, so that later uses read it instead of working it out again."""
    return F.explode(F.array(value))


def window_hashes(words: Column, length: Column) -> Column:
    """(first word, hash) of the windows of `length` words at every word; none if there are fewer words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at, length)).alias("hash")))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", least_share: float = 0.6) -> DataFrame:
    """(key, text_hash, item, share, same_values) for each question of `benchmark` that a text of `documents` holds.

    Both become templates, and windows of templates are joined by hash. Where one is shared, the whole question is laid over
    the document at that place. `share` is the part of its words whose templates agree; it must reach `least_share`. Slots must be
    consistent: equal values in the question have equal values in the document. Different ones may have become equal.
    `same_values` tells copies from questions with other values. A document has a row for each question it holds, with its best place.
    Questions under eight words are found where all their words agree. Null and blank texts hold nothing. Rows with equal key and text have one result; `text_hash`
    (xxhash64) tells apart rows with equal or null keys.
    """
    items = benchmark.select(F.col(item).alias("item"), words_of(F.col(item_text)).alias("item_words"), words_of(template(F.col(item_text))).alias("item_template"))
    length = F.least(F.size("item_template"), F.lit(WINDOW))
    lengths = [row[0] for row in items.select(length).where(length > 0).distinct().collect()]
    asked = items.where(length > 0).select("item", F.explode(window_hashes(F.col("item_template"), length)).alias("w")).select(
        "item", F.col("w.at").alias("item_at"), "w.hash").distinct()
    name = [F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")]
    held = documents.select(*name, once(words_of(template(F.col(text)))).alias("words"))
    windows = F.concat(*(window_hashes(F.col("words"), F.lit(n)) for n in lengths or [WINDOW]))
    held = held.select("key", "text_hash", F.explode(windows).alias("w")).select("key", "text_hash", F.col("w.at").alias("at"), "w.hash")
    places = held.join(broadcast_if_bounded(asked), "hash").select("key", "text_hash", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    whole = documents.select(F.col(key).alias("doc_key"), F.xxhash64(text).alias("doc_hash"), F.col(text).alias("whole"))
    shifts = places.groupBy("key", "text_hash").agg(F.collect_set(F.struct("item", "shift")).alias("places"))
    told = shifts.join(whole, F.col("key").eqNullSafe(F.col("doc_key")) & (F.col("text_hash") == F.col("doc_hash"))).select(
        "key", "text_hash", "places", once(F.struct(words_of(F.col("whole")).alias("words"), words_of(template(F.col("whole"))).alias("template"))).alias("d"))
    first = F.greatest(F.lit(0), F.col("p.shift"))
    part = lambda words: F.slice(words, first + 1, F.greatest(F.col("p.shift") + F.col("length") - first, F.lit(0)))
    laid = told.select("key", "text_hash", "d", F.explode("places").alias("p")).join(
        items.withColumn("length", F.size("item_template")), F.col("p.item") == F.col("item")).select(
        "key", "text_hash", "item", "item_words", "item_template", "length", once(F.struct(
            (first - F.col("p.shift")).alias("skipped"), part(F.col("d.words")).alias("words"), part(F.col("d.template")).alias("template"))).alias("h"))
    pairs = F.transform("item_template", lambda asked, i: F.struct(
        asked.alias("template"), F.get("item_words", i).alias("asked"), F.get("h.words", i - F.col("h.skipped")).alias("held"),
        F.coalesce(asked == F.get("h.template", i - F.col("h.skipped")), F.lit(False)).alias("agree")))
    agreed = laid.select("key", "text_hash", "item", "length", once(F.filter(pairs, lambda p: p["agree"])).alias("agreed"))
    slots = F.filter("agreed", lambda p: p["template"].contains("‹"))
    found = agreed.select("key", "text_hash", "item", (F.size("agreed") / F.col("length")).alias("share"), once(slots).alias("slots"))
    count = lambda values: F.size(F.array_distinct(values))
    consistent = count(F.transform("slots", lambda p: F.struct(p["asked"], p["held"]))) == count(F.col("slots.asked"))
    same = F.forall("slots", lambda p: p["asked"] == p["held"])
    best = found.where((F.col("share") >= least_share) & consistent).groupBy("key", "text_hash", "item").agg(
        F.max(F.struct("share", same.alias("same_values"))).alias("best"))
    return best.select(F.col("key").alias(key), "text_hash", "item", "best.share", "best.same_values")
