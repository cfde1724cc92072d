"""Remove passages that occur anywhere else in the corpus, found with run-length compressed suffix indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.batches import text_groups
from cellarflow.llm.near_duplicates import mix

#: Bytes of the strings by which passages find each other. Every passage of the wanted length holds one that is chosen by its content alone.
ANCHOR = 64
#: Bytes of text that are hashed at once, and those indexed at once. Both take many times as much memory for their numbers.
HASHED_BYTES, INDEXED_BYTES = 1 << 18, 1 << 20
#: An anchor with more different surroundings than this has its strings counted by hash over all tasks, so that no task gets them all.
MOST_SURROUNDINGS = 1000
FACTOR = 0x9E3779B97F4A7C15
UNFACTOR = pow(FACTOR, -1, 1 << 64)


class Fingerprints:
    """64-bit hashes of any strings within `data`, from sums over its bytes."""

    def __init__(self, data: np.ndarray):
        powers = lambda base: np.multiply.accumulate(np.array([1] + [base] * len(data), np.uint64))
        values = mix(np.arange(1, 257, dtype=np.uint64))[data] * powers(FACTOR)[:-1]
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        self.scale = powers(UNFACTOR)

    def of(self, first: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix((self.total[first + sizes] - self.total[first]) * self.scale[first])


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, n, anchor, part): n strings of `length` bytes in a row, from `first` on, that share the same least-hashed ANCHOR bytes.

    Each string that lies within a text belongs to one such row, which its content alone chooses. `anchor` is the hash of the
    shared bytes, `part` that of all bytes of the n strings.
    """
    n, window = len(data) - length + 1, length - ANCHOR + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    prints = Fingerprints(data)
    hashes = prints.of(np.arange(len(data) - ANCHOR + 1), ANCHOR)
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)  # of equal ones, the first
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = starts[np.searchsorted(starts, np.arange(n), side="right")]
    whole = np.flatnonzero(np.arange(n) + length <= ends)
    chosen = (least[:n][whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    first, counts = whole[new], np.diff(np.append(new, len(chosen)))
    return first, counts, hashes[chosen[new]], prints.of(first, counts + length - 1)


def suffix_order(data: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes by their first `depth` symbols, and the rank of each; `ends` are the positions that close a text."""
    rank = data.astype(np.int64)
    reach = 1
    while True:
        order = np.argsort(rank)
        ranks = np.cumsum(np.concatenate([[0], np.diff(rank[order]) != 0]))
        rank = np.empty(len(data), np.int64)
        rank[order] = ranks
        if reach >= depth or ranks[-1] == len(data) - 1:
            return order, rank
        shifted = np.zeros(len(data), np.int64)
        shifted[:-reach] = rank[reach:] + 1
        rank = rank * (int(rank.max()) + 2) + shifted
        reach *= 2


def match_lengths(texts: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, each followed by an end mark of its own: how far what starts there also occurs elsewhere in texts of its group.

    The index is the Burrows-Wheeler transform in runs: only at the ends of runs is the match with the suffix next in order measured.
    Inside a run, both suffixes follow the same symbol, so the match is one shorter than that of the position before. One pass
    over the text thus gives all lengths from the samples. Also returns where each text starts.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts) + 256 * np.repeat(groups, sizes)
    marks = starts + sizes - 1
    data[marks] = np.arange(len(texts))
    order, _ = suffix_order(data, marks, int(sizes.max()))
    before = data[order - 1]
    left = np.repeat(marks, sizes) - np.arange(len(data))
    best = np.zeros(len(data), np.int64)
    for one, other in ((order[1:], order[:-1]), (order[:-1], order[1:])):
        sampled = np.flatnonzero(before[1:] != before[:-1])
        a, b = one[sampled], other[sampled]
        length, limit = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
        open_ = np.arange(len(a))
        while len(open_):
            open_ = open_[length[open_] < limit[open_]]
            same = data[a[open_] + length[open_]] == data[b[open_] + length[open_]]
            open_ = open_[same]
            length[open_] += 1
        reach = np.zeros(len(data), np.int64)
        reach[a] = a + length
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(len(data)))
    return np.minimum(best, left), starts


def remove_repeats(documents: DataFrame, folder: str, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_text) for every row: its UTF-8 bytes without those in a string of `length` bytes that also starts elsewhere.

    Elsewhere is any other place in any text, the same included; matches do not go past a text's end. All is judged on the input. Equal texts
    are looked at once. Null texts are empty; rows with null or equal keys are rows of their own.

    Strings meet by their anchors. Where an anchor's whole surroundings occur again, all their strings do. Different surroundings of one
    anchor are indexed together, each once; those of very common anchors are instead compared string by string, by hashes
    that all tasks count. `folder` takes intermediate tables.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("name", F.unhex(F.md5("text")))

    def table(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in text_groups(batch.column(1), HASHED_BYTES):
                texts = batch.column(1).slice(start, n).cast(pa.large_binary()).to_pylist()
                starts = np.cumsum([0, *map(len, texts)])
                at, counts, anchor, part = anchors(np.frombuffer(b"".join(texts), np.uint8), starts, length)
                owners = np.searchsorted(starts, at, side="right") - 1
                names = batch.column(0).slice(start, n).take(pa.array(owners))
                yield pa.RecordBatch.from_arrays([names, *map(pa.array, (at - starts[owners], counts, anchor.view(np.int64), part.view(np.int64)))],
                                                 names=["name", "at", "n", "anchor", "part"])

    found = table(rows.select("name", "text").mapInArrow(find, "name binary, at long, n long, anchor long, part long"), "anchors")
    place = F.xxhash64("name", "at")
    again = found.groupBy("anchor").agg(F.min(place).alias("x"), F.max(place).alias("y")).where("x < y").select("anchor")
    places = table(found.join(again, "anchor", "left_semi").distinct(), "places")
    parts = table(places.groupBy("anchor", "part").agg(F.count("*").alias("times"), F.min(F.struct("name", "at", "n")).alias("first")), "parts")
    whole = places.join(parts.where("times > 1"), ["anchor", "part"], "left_semi").select("name", F.col("at").alias("a"), (F.col("at") + F.col("n") + length - 1).alias("b"))

    kinds = parts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = parts.join(kinds, "anchor").select("first.name", F.struct("anchor", "first.at", "first.n", (F.col("times") > 1).alias("again"), (F.col("kinds") > MOST_SURROUNDINGS).alias("common")).alias("p"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                columns = {name: [p[name] for p in row["parts"]] for name in ("anchor", "at", "again", "common")}
                data = [data[p["at"] : p["at"] + p["n"] + length - 1] for p in row["parts"]]
                yield pa.RecordBatch.from_pydict({"name": [row["name"]] * len(data), **columns, "data": data})

    texts = rows.select("name", "text").dropDuplicates(["name"]).join(wanted.groupBy("name").agg(F.collect_list("p").alias("parts")), "name")
    around = table(texts.mapInArrow(surround, "name binary, anchor long, at long, again boolean, common boolean, data binary"), "surroundings")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            data = group.column("data").to_pylist()
            lengths, starts = match_lengths(data, np.unique(np.asarray(group.column("anchor")), return_inverse=True)[1])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], lengths >= length, [0]]))).reshape(-1, 2)
            owners = np.searchsorted(starts, edges[:, 0], side="right") - 1
            spans = edges + (np.asarray(group.column("at")) - starts)[owners][:, None]
            yield from pa.table({"name": group.column("name").take(pa.array(owners)), "a": spans[:, 0], "b": spans[:, 1] + length - 1}).to_batches()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in text_groups(batch.column("data"), HASHED_BYTES):
                group = batch.slice(start, n)
                data = group.column("data").to_pylist()
                sizes = np.array([len(d) for d in data])
                counts = sizes - length + 1
                owners = np.repeat(np.arange(n), counts)
                offsets = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
                strings = Fingerprints(np.frombuffer(b"".join(data), np.uint8)).of((np.cumsum(sizes) - sizes)[owners] + offsets, length)
                taken = group.select(["name", "anchor", "again"]).take(pa.array(owners))
                at = np.asarray(group.column("at"))[owners] + offsets
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(at), pa.array(strings.view(np.int64))], names=["name", "anchor", "again", "a", "string"])

    indexed = around.where("not common").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, "name binary, a long, b long")
    strings = table(around.where("common").mapInArrow(spell, "name binary, anchor long, again boolean, a long, string long"), "strings")
    common = strings.groupBy("anchor", "string").count().where("count > 1")
    counted = strings.where("not again").join(common, ["anchor", "string"], "left_semi").select("name", "a", (F.col("a") + length).alias("b"))
    covered = whole.union(indexed).union(counted)
    covered = table(covered.groupBy("name").agg(F.collect_set(F.struct("a", "b")).alias("covered")), "covered")
    copies = rows.groupBy("name").count().where("count > 1")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_text": []}
            for text_, spans, count in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                data = text_.encode()
                spans = [{"a": 0, "b": len(data)}] if count and len(data) >= length else sorted(spans or [], key=lambda s: s["a"])
                kept, end, n_spans = [], 0, 0
                for span in spans:
                    if span["a"] > end or not n_spans:
                        kept.append(data[end : span["a"]])
                        n_spans += 1
                    end = max(end, span["b"])
                kept = b"".join([*kept, data[end:]])
                for name, value in zip(out, (len(data), len(data) - len(kept), n_spans, kept)):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(out[n], pa.int64()) for n in list(out)[:3]), pa.array(out["kept_text"], pa.binary())], names=["key", *out])

    whole = rows.join(covered, "name", "left").join(copies, "name", "left").select("key", "text", "covered", "count")
    return whole.mapInArrow(cut, f"key {rows.schema['key'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_text binary").withColumnRenamed("key", key)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in tables of about INDEXED_BYTES; rows with equal anchors, which follow each other, stay in one table."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.column("data").nbytes for b in waiting) >= INDEXED_BYTES:
            group = pa.Table.from_batches(waiting)
            keys = np.asarray(group.column("anchor"))
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield group.slice(0, cut)
                waiting = group.slice(cut).combine_chunks().to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)
