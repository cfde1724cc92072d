"""Score texts with a probabilistic suffix tree over words: contexts of varying length, each kept only if it predicts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarflow.llm.batches import GROUP_BYTES, split_words, text_groups

#: Stands for the end of a text, and for what comes before its first word. No word holds a line break.
END = "\n"
#: Groups of texts: their lengths with the ends, which are learned, their words as numbers, and the hashes of words whose numbers are still to be found.
CODED = "group long, sizes binary, learned binary, codes binary, words array<long>"
DEALT = "branch long, first long, size int, places binary"


def pack(table: np.ndarray) -> bytes:
    """Rows of small 32-bit numbers, compressed. Bytes of equal weight stand together, which makes them smaller."""
    return pa.compress(np.ascontiguousarray(table, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def code_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of consecutive rows (row, text, learn): (first row, each text's length with its end, whether it is learned, its words as places among the hashes, hashes)."""
    for batch in batches:
        numbers = np.asarray(batch.column(0))
        breaks = [0, *np.flatnonzero(np.diff(numbers) != 1) + 1, len(numbers)]
        for begin, stop in zip(breaks, breaks[1:]):
            part = batch.slice(begin, stop - begin)
            for start, length in text_groups(part.column(1), 2 * GROUP_BYTES):
                words = split_words(pc.ascii_lower(pc.fill_null(part.column(1).slice(start, length), "")))
                hashes = pd.util.hash_array(np.array([*words.distinct.to_pylist(), END], object), categorize=False).view(np.int64)
                codes = np.insert(words.codes.astype(np.int32), words.starts[1:], len(hashes) - 1)
                learned = np.asarray(pc.fill_null(part.column(2).slice(start, length), False).cast(pa.int8()))
                yield int(numbers[begin + start]), (words.counts + 1).astype(np.int32), learned, codes, hashes


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word is learned, and in all."""
    for _, sizes, learned, codes, hashes in code_texts(batches):
        counts = [np.bincount(codes[keep], minlength=len(hashes)) for keep in (np.repeat(learned, sizes) > 0, slice(None))]
        yield pa.RecordBatch.from_arrays([pa.array(hashes), *map(pa.array, counts)], names=["word", "n", "uses"])


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile leave no shuffle files on disk, since only the tables are read again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def rank_words(counted: DataFrame, folder: str) -> DataFrame:
    """The rows (word, n, uses) with `id`; the word with the highest `n` has the id 0."""
    with shuffles_freed(counted.sparkSession):
        counted.orderBy(F.desc("n"), "word").withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = counted.sparkSession.read.schema("word long, n long, uses long, row long").parquet(folder)
    part = F.shiftright("row", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))  # one row for each task
    return rows.join(F.broadcast(before), part == F.col("part")).select(
        "word", "n", "uses", (F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))).cast("int").alias("id"))


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, otherwise: np.ndarray | int) -> np.ndarray:
    """The value of each key in the ascending `known`."""
    if not len(known):
        return np.broadcast_to(otherwise, len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], otherwise)


def numbers_of(*parts: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal pairs of numbers share a number from 0 on; also how many there are."""
    codes, distinct = pd.factorize(parts[0].astype(np.int64) << 32 | parts[1].astype(np.int64) & 0xFFFFFFFF)
    return codes, len(distinct)


def branch_chances(before: np.ndarray, words: np.ndarray, contexts: list[np.ndarray], counts: list[np.ndarray], seen: np.ndarray,
                   least_count: int, least_divergence: float) -> np.ndarray:
    """The probability of each word after the words before it, by one branch of the tree: all that follows some last words.

    `contexts` has for each distance the word that stands so far before, or -1, `counts` how often each row is learned in contexts of that
    length, and `seen` how often the nearest word is learned in all.
    """
    chance, context = before, np.zeros(len(words), np.int64)
    for distance, (previous, n) in enumerate(zip(contexts, counts)):
        there = previous >= 0
        n = np.where(there, n, 0)
        context, size = numbers_of(context, previous)
        sequence, many = numbers_of(context, words)
        row = np.zeros(many, np.int64)
        row[sequence] = np.arange(len(words))
        times = np.bincount(sequence, n, many)
        times[times < least_count] = 0
        found = row[times > 0]
        of, n_of, shorter = context[found], times[times > 0], chance[found]
        total = np.zeros(size)
        if distance:
            total += np.bincount(context, n, size)
        else:
            total[context] = seen
        followed, followers = np.bincount(of, n_of, size), np.bincount(of, minlength=size)
        left = np.where(followers > 0, (total - followed + followers) / np.maximum(total + followers, 1), 1)
        total += followers
        after = n_of / total[of] + left[of] * shorter
        divergence = np.bincount(of, after * np.log(after / shorter), size) + left * np.maximum(1 - np.bincount(of, shorter, size), 1e-12) * np.log(left)
        kept = there & ((followers > 0) & (divergence >= least_divergence))[context]
        chance = np.where(kept, times[sequence] / np.maximum(total, 1)[context] + left[context] * chance, chance)
    return chance


def score_texts(documents: DataFrame, text: str, learn: Column, folder: str, depth: int = 2, common_share: float = 2e-6,
                least_count: int = 2, least_divergence: float = 0.02, branch_words: int = 1 << 19) -> DataFrame:
    """Each row of `documents` as the struct `document`, with how likely its text is by a tree fitted to the rows where `learn` holds.

    The tree holds all words, and all sequences of up to `depth` + 1 words that occur `least_count` times, so it grows with the texts. A context is kept
    if the next word's distribution after it diverges from that after the shorter context. Then a sequence's last word has its share
    of what follows, and all words share the rest as after the shorter context.

    `n_tokens` counts words and the end, `n_known` those that the learned texts have. `base_score` is the text's log10
    probability by add-one word counts, `score` that by the tree; words never seen share as much as words seen for the first time.
    Null and empty texts are an end alone.

    Every word of every text goes once to the branch of the tree that it is scored by, the one of the word before it, along with that branch's learned
    words. Branches of over `branch_words` words are dealt to several tasks by the word before that; each gets the counts of what follows the first.
    The ids of words that make up `common_share` of all tokens are sent to every task, all others are joined. `folder` takes the
    intermediate tables, each written once, so that a lost executor changes no numbers.
    """
    spark = documents.sparkSession
    numbered = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), learn.alias("learn"), F.monotonically_increasing_id().alias("row"))
    numbered.write.option("compression", "zstd").parquet(f"{folder}/documents")
    rows = spark.read.schema(numbered.schema).parquet(f"{folder}/documents")
    texts = rows.select("row", F.col("document").getField(text).alias("text"), "learn")
    words = rank_words(texts.mapInArrow(count_words, "word long, n long, uses long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), f"{folder}/words")
    uses = words.agg(F.coalesce(F.sum("uses"), F.lit(1))).first()[0]
    words = words.where("n > 0")
    # Since ids go by frequency, the number of words of each frequency tells the count of every id.
    steps = words.groupBy("n").agg(F.count("*").alias("types")).toPandas().sort_values("n", ascending=False)
    tokens, types = int((steps["n"] * steps["types"]).sum()), int(steps["types"].sum())
    ends, frequencies = steps["types"].cumsum().to_numpy(np.int64), np.append(steps["n"].to_numpy(np.int64), 0)
    common = words.where(F.col("n") >= common_share * tokens).select("word", "id").toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(np.int64), common["id"].to_numpy(np.int64), ends, frequencies))
    # By share where texts are few, so that the same words are dealt out as they grow.
    branch_words = min(branch_words, max(1 << 12, tokens >> 8))
    branches = -(-uses // branch_words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, sizes, learned, codes, hashes in code_texts(batches):
            ids = looked_up(hashes, *shared.value[:2], -1)
            rare = ids < 0
            ids = np.where(rare, -np.cumsum(rare), ids)
            row = {"group": group, "sizes": sizes.tobytes(), "learned": learned.tobytes(), "codes": pack(ids[codes]), "words": hashes[rare]}
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row.values()], names=list(row))

    coded = texts.mapInArrow(number, CODED)
    rare = coded.select("group", F.posexplode("words").alias("place", "word")).join(words.where(F.col("n") < common_share * tokens).select("word", "id"), "word").groupBy("group").agg(
        F.collect_list(F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("id").cast("long"))).alias("found"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups with the ids of all their words; those never learned share the next free one."""
        for batch in batches:
            for i in range(batch.num_rows):
                sizes, codes, found, n = (batch.column(k)[i] for k in (1, 3, 4, 5))
                ids = np.full(n.as_py() + 1, types)
                if found.is_valid:
                    found = np.asarray(found.values)
                    ids[(found >> 32) + 1] = found & 0xFFFFFFFF
                codes = unpack(codes.as_py(), np.frombuffer(sizes.as_py(), np.int32).sum())
                filled = pa.array([pack(np.where(codes < 0, ids[np.maximum(-codes, 0)], codes))])
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(i, 1) for k in range(3)), filled], names=["group", "sizes", "learned", "codes"])

    kind = "group long, sizes binary, learned binary, codes binary"
    with shuffles_freed(spark):
        coded.select("group", "sizes", "learned", "codes", F.size("words").alias("n")).join(rare, "group", "left").select(
            "group", "sizes", "learned", "codes", "found", "n").mapInArrow(fill, kind).write.parquet(f"{folder}/coded")
    ready = spark.read.schema(kind).parquet(f"{folder}/coded")

    def count_of(ids: np.ndarray) -> np.ndarray:
        return shared.value[3][np.searchsorted(shared.value[2], ids, side="right")]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each group of texts its number, the learned ones, and for each word (the words before it from the nearest on, the word, its text)."""
        for batch in batches:
            for i in range(batch.num_rows):
                group, sizes, learned, codes = (batch.column(k)[i].as_py() for k in range(4))
                sizes, learned = np.frombuffer(sizes, np.int32), np.frombuffer(learned, np.int8)
                said, owners = unpack(codes, sizes.sum()), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                place = np.arange(len(said)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                before = [np.where(place >= k, np.roll(said, k), np.where(place == k - 1, said[-1], -1)) for k in range(1, depth + 1)]
                yield group, learned, np.stack([*before, said, owners]).astype(np.int32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, learned, table in places(batches):
            # Words after one that was never learned are scored alone, so they may go anywhere.
            parts = np.where(table[0] < types, -(-count_of(table[0]) // branch_words), branches)
            branch = (table[0] + np.where(table[0] < types, table[min(1, depth - 1)], table[-1]).astype(np.int64) % parts) % branches
            table[-1] = 2 * table[-1] + learned[table[-1]]
            order = np.argsort(branch << 32 | table[0], kind="stable")
            table, branch = table[:, order], branch[order]
            bounds = np.flatnonzero(np.diff(branch, prepend=-1, append=-1))
            firsts = table[:, bounds[:-1]]
            # In order of the nearest word and the text, the steps from one to the next are small.
            table[0], table[-1] = np.diff(table[0], prepend=0), np.diff(table[-1], prepend=0)
            table[:, bounds[:-1]] = firsts
            packed = [pack(table[:, i:j]) for i, j in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(branch[bounds[:-1]]), pa.array(np.full(len(packed), group)), pa.array(np.diff(bounds).astype(np.int32)), pa.array(packed, pa.binary())],
                                             names=["branch", "first", "size", "places"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learned, table in places(batches):
            large = (count_of(table[0]) > branch_words) & (learned[table[-1]] > 0)
            pairs, n = np.unique(table[0][large].astype(np.int64) << 32 | table[-2][large], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(n)], names=["context", "word", "n"])

    def score(branch: pa.Table) -> pa.Table:
        given = branch.filter(pc.is_valid(branch["context"]))
        dealt = branch.filter(pc.is_valid(branch["places"])).select(["first", "size", "places"]).to_pylist()
        unpacked = [unpack(d["places"], (depth + 2) * d["size"]).reshape(depth + 2, -1) for d in dealt]
        for part in unpacked:
            part[0], part[-1] = np.cumsum(part[0]), np.cumsum(part[-1])
        table = np.concatenate([np.zeros((depth + 2, 0), np.int32), *unpacked], axis=1)
        first = np.repeat(np.array([d["first"] for d in dealt], np.int64), [d["size"] for d in dealt])
        owners, texts = pd.factorize(first + (table[-1] >> 1))
        learned, more = table[-1] & 1, np.full(given.num_rows, -1, np.int32)
        said = np.concatenate([table[-2], given["word"].to_numpy()])
        contexts = [np.concatenate([table[k], more if k else given["context"].to_numpy()]) for k in range(depth)]
        seen, n = count_of(contexts[0]), count_of(said)
        counts = [np.concatenate([learned, given["n"].to_numpy()])] * depth
        counts[0] = np.where((seen > branch_words) & (np.arange(len(said)) < len(learned)), 0, counts[0])
        chance = np.where(n > 0, n, max(types, 1)) / max(tokens + types, 1)
        chance = branch_chances(chance, said, contexts, counts, seen, least_count, least_divergence)[:len(learned)]
        n = n[:len(learned)]
        sums = [np.bincount(owners, v, len(texts)) for v in (np.ones(len(n)), n > 0, np.log10((n + 1) / (tokens + types + 1)), np.log10(chance))]
        return pa.table([pa.array(texts), *map(pa.array, sums)], names=["row", "n_tokens", "n_known", "base_score", "score"])

    parts = F.ceil(F.col("seen") / branch_words)
    large = words.where(F.col("n") > branch_words).select(F.col("id").alias("context"), F.col("n").alias("seen"))
    followers = ready.mapInArrow(follow, "context int, word int, n long").groupBy("context", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    given = followers.join(F.broadcast(large), "context").select(
        F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda k: (F.col("context") + k) % branches))).alias("branch"), "context", "word", "n")
    dealt = ready.mapInArrow(deal, DEALT).unionByName(given, allowMissingColumns=True)
    sums = dealt.groupBy("branch").applyInArrow(score, "row long, n_tokens double, n_known double, base_score double, score double")
    sums = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return rows.join(sums, "row").select("document", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"), F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
