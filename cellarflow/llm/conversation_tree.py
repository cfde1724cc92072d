"""Find what conversations share from their start: the tree of all first turns, with what each branch would save if it were computed once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Conversations that are searched at once are up to 2 to this power in a row.
RUN_BITS = 14
NODE = "key long, depth long, parent long, members long, children long, leaves long, saved long, ends string"
NOBODY = hashlib.sha256().hexdigest()


def ordered_turns(rows: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """(key, turns) for each conversation: its roles and texts, nulls as empty ones, by turn number. A null number comes first; ties go by role, then text, and all stay."""
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct(F.col(order).alias("number"), *filled)))
    return rows.groupBy(key).agg(F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


class Extents:
    """How far rows in order share their first turns, from how many turns each shares with the one before it."""

    def __init__(self, shared: np.ndarray) -> None:
        self.least = least_of_runs(shared)

    def find(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last row that have the first `depth` turns of `row`; each end is searched for by itself, in halving steps."""
        n = len(self.least[0])
        first, last = row.copy(), row.copy()
        for power in reversed(range(len(self.least))):
            step, least = 1 << power, self.least[power]
            last += step * ((last + step < n) & (least[np.minimum(last + 1, n - step)] >= depth))
            first -= step * ((first >= step) & (least[np.clip(first - step + 1, 0, n - step)] >= depth))
        return first, last


def least_of_runs(values: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the least of so many values in a row from each place on."""
    table = [values]
    while (step := 1 << len(table)) <= len(values):
        table.append(np.minimum(table[-1][: len(values) - step + 1], table[-1][step // 2 :]))
    return table


def least_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    power = np.frexp((last - first + 1).astype(float))[1] - 1
    found = np.zeros(len(first), table[0].dtype)
    for p, values in enumerate(table):
        some = power == p
        found[some] = np.minimum(values[first[some]], values[last[some] + 1 - (1 << p)])
    return found


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two conversations share, each turn 16 bytes; -1 if there is no such conversation."""
    if a is None or b is None:
        return -1
    turns = min(len(a), len(b)) // 16
    differ = (np.frombuffer(a, "u8", 2 * turns) != np.frombuffer(b, "u8", 2 * turns)).reshape(-1, 2).any(axis=1)
    return int(differ.argmax()) if differ.any() else turns


def names_of_starts(turns: bytes) -> list[str]:
    """A name for the conversation's first 0, 1, 2 and so on turns."""
    running, names = hashlib.sha256(), []
    for i in range(0, len(turns) + 1, 16):
        names.append(running.hexdigest())
        running.update(turns[i : i + 16])
    return names


def nodes_of_run(rows: pa.Table, around: pa.Table) -> pa.Table:
    """The nodes of conversations in a row, each once. One that neighbouring runs share has a name, and its figures are those of this run alone."""
    rows = rows.sort_by("row")
    keys, texts = rows["key"].to_numpy(), rows["path"].to_pylist()
    lengths = np.array([len(p) // 16 for p in texts])
    starts, turns = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(texts), "u8").reshape(-1, 2)
    n, before, after = len(keys), shared_turns(around["before"][0].as_py(), texts[0]), shared_turns(texts[-1], around["after"][0].as_py())
    chars = np.concatenate([[0], np.cumsum(np.concatenate([*rows["sizes"].to_pylist(), []]))]).astype(np.int64)
    first_chars = lambda row, depth: chars[starts[row] + depth] - chars[starts[row]]

    shared, open_rows, depth = np.zeros(n, np.int64), np.arange(1, n), 0
    while len(open_rows):
        open_rows = open_rows[np.minimum(lengths[open_rows], lengths[open_rows - 1]) > depth]
        open_rows = open_rows[(turns[starts[open_rows] + depth] == turns[starts[open_rows - 1] + depth]).all(axis=1)]
        shared[open_rows] += 1
        depth += 1
    shared[0] = -1
    extents, least_keys = Extents(shared), least_of_runs(keys)

    new = lengths - shared  # each row brings the nodes below what it shares with the row before it
    offsets = np.cumsum(new) - new
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - offsets[row] + shared[row] + 1
    first, last = extents.find(row, depth)
    above = np.maximum(depth - 1, 0)
    parent_first, parent_last = extents.find(row, above)
    is_root = depth == 0

    with_before = shared.copy()
    with_before[0] = before
    with_after = np.append(shared[1:], after)
    earlier = lambda first, depth: (first == 0) & (before >= depth)
    later = lambda last, depth: (last == n - 1) & (after >= depth)
    known = earlier(row, depth)
    parents = (offsets[parent_first] + above - shared[parent_first] - 1)[~is_root & ~known]
    leaf = np.concatenate([[0], np.cumsum(with_after < lengths)])
    common = np.cumsum(first_chars(np.arange(n), np.maximum(with_before, 0)))
    upper = first_chars(row, above)
    saved = common[last] - common[first] - (last - first) * upper + known * (common[0] - upper)

    same = np.append((shared[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]), False)
    copies_end = np.flatnonzero(~same)
    ending = np.flatnonzero(depth == lengths[row])
    ends = np.full(len(row), "", object)
    ends[ending] = [",".join(map(str, keys[a : b + 1])) for a, b in zip(row[ending], copies_end[np.searchsorted(copies_end, row[ending])])]

    first_names, last_names = names_of_starts(texts[0]), names_of_starts(texts[-1])
    name_of = lambda first, last, depth: [first_names[d] if e else last_names[d] if l else None for d, e, l in zip(depth, earlier(first, depth), later(last, depth))]
    names, parent_names = name_of(first, last, depth), name_of(parent_first, parent_last, above)
    return pa.table({
        "key": least_between(least_keys, first, last), "depth": depth, "parent": pa.array(least_between(least_keys, parent_first, parent_last), mask=is_root),
        "members": last - first + 1, "children": np.bincount(parents, minlength=len(row)), "leaves": leaf[last + 1] - leaf[first], "saved": saved,
        "ends": [e if name else hashlib.sha256(e.encode()).hexdigest() if e else NOBODY for e, name in zip(ends, names)],
        "name": pa.array(names, pa.string()), "parent_name": pa.array([None if root else name for name, root in zip(parent_names, is_root)], pa.string()),
        "run": pa.array([rows["run"][0].as_py()] * len(row), pa.int64())})


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, ends) from parts of lists in order: the hash of each whole list. Only one part is held at a time, however long the list is."""
    name = running = None
    done = lambda: pa.RecordBatch.from_pydict({"name": [name], "ends": [running.hexdigest()]})
    for batch in batches:
        for next_name, part in zip(batch["name"].to_pylist(), batch["ends"]):
            if next_name != name:
                if name is not None:
                    yield done()
                name, running = next_name, hashlib.sha256()
            else:
                running.update(b",")
            running.update(part.as_py().encode())
    if name is not None:
        yield done()


def shared_starts(conversations: DataFrame, folder: str, key: str = "conv_id", turns: str = "turns", run_bits: int = RUN_BITS) -> DataFrame:
    """One row for each distinct start of a conversation, from the empty one on: a node of the tree of all turns.

    `key` is its least member, `depth` its number of turns, `parent` the parent's key, `members` the conversations that start so, `children` the
    different next turns, `leaves` the nodes without children below it, itself included, `saved` the characters that need not be repeated if each turn
    in its branch is kept once, and `ends` the SHA-256 of the keys of conversations that end there, ascending and with commas.

    `turns` is a list of (role, text); null and empty lists are conversations without turns. Conversations without a key are left out; rows with the same key
    count each. Conversations are sorted by their turns' digests, so a common start is spread over many tasks: each run of them is searched alone, and
    nodes on the border of runs are added up. A table without rows has no nodes. `folder` takes the intermediate tables, each written once.
    """
    spark = conversations.sparkSession

    def table(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    filled = lambda c: F.coalesce(c, F.lit(""))
    spelled = lambda t: F.md5(F.concat(F.length(filled(t.role)).cast("string"), F.lit(":"), filled(t.role), filled(t.text)))
    listed = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.coalesce(turns, F.array().cast(conversations.schema[turns].dataType)).alias("turns"))
    paths = table(listed.select("key", F.unhex(F.array_join(F.transform("turns", spelled), "")).alias("path"),
                                F.transform("turns", lambda t: F.length(filled(t.text))).alias("sizes")), "paths")
    ordered = table(paths.repartitionByRange("path", "key").sortWithinPartitions("path", "key").withColumn("row", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("run", F.shiftright("row", run_bits))

    ends = lambda by: ordered.groupBy(by).agg(F.min_by("path", "row").alias("first"), F.max_by("path", "row").alias("last"))
    runs, tasks = ends("run").withColumn("task", F.shiftright("run", 33 - run_bits)), ends(F.shiftright("row", 33).alias("task"))
    in_task, by_task = Window.partitionBy("task").orderBy("run"), Window.orderBy("task")  # the latter has one row for each task that sorted
    tasks = tasks.select("task", F.lag("last").over(by_task).alias("earlier"), F.lead("first").over(by_task).alias("later"))
    around = runs.withColumns({"before": F.lag("last").over(in_task), "after": F.lead("first").over(in_task)}).join(tasks, "task").select(
        F.col("run").alias("beside"), F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    found = ordered.groupBy("run").cogroup(around.groupBy("beside")).applyInArrow(nodes_of_run, f"{NODE}, name string, parent_name string, run long")
    nodes = table(found, "nodes")

    cut = nodes.where("name is not null")
    lists = cut.where("ends != ''").select("name", "run", "ends").repartition("name").sortWithinPartitions("name", "run").mapInArrow(hash_lists, "name string, ends string")
    sums = [F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")]
    joined = cut.groupBy("name").agg(F.min("key").alias("key"), F.first("depth").alias("depth"), F.first("parent_name").alias("parent_name"), *sums)
    joined = table(joined.join(lists, "name", "left").withColumn("ends", F.coalesce("ends", F.lit(NOBODY))), "joined")
    parents = joined.select(F.col("name").alias("parent_name"), F.col("key").alias("parent"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    whole = nodes.where("name is null")
    below = whole.where("parent_name is not null").drop("parent", "name", "run").unionByName(joined.drop("name")).join(parents, "parent_name", "left")
    return whole.where("parent_name is null").select(columns).unionByName(below.select(columns))
