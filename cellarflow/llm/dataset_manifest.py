"""Prove that documents belong to a dataset: a hash tree over all of them, written as logs in postorder."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Nodes that share a parent.
FANOUT = 16
#: A builder hashes three levels above at most 4,096 nodes in a row, so its log stays under 300 KB.
LEVELS = 3
SPAN = FANOUT**LEVELS
#: Letters of a digest.
DIGEST = 64
PROOF = "array<struct<place: int, siblings: array<string>>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 over all values, each as its UTF-8 length, a colon and its text, or as `-` if null, so that no two records are spelled alike."""
    texts = [v.cast("string") for v in values]
    spelled = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*spelled), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a proof leads to from a leaf's digest. It is the manifest's root only if the leaf is as it was."""

    def parent(node: Column, step: Column) -> Column:
        before = F.slice(step.siblings, F.lit(1), step.place)
        after = F.slice(step.siblings, step.place + 1, F.lit(FANOUT))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(proof, digest, parent)


def height(size: int) -> int:
    """Levels above `size` nodes until one is left, at most those that one builder writes."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return min(levels, LEVELS)


def position(level: int, number: int, leaves: int) -> int:
    """Where a log holds the node that is the `number`th of its level.

    A node is written as soon as the last leaf below it is. Before that leaf come all earlier ones and each whole subtree that they fill,
    and after it the nodes that it completes, from the lowest level up.
    """
    last = min((number + 1) * FANOUT**level, leaves) - 1
    return sum(last // FANOUT**k for k in range(LEVELS + 1)) + level


def postorder(digests: list[str], levels: int) -> list[str]:
    """The digests of a tree's nodes in the order in which they are complete; the last one is its top."""
    log, open_nodes = [], [[] for _ in range(levels + 1)]
    for number, node in enumerate(digests, 1):
        log.append(node)
        for level in range(levels):
            open_nodes[level].append(node)
            if len(open_nodes[level]) < FANOUT and number < len(digests):
                break
            node = hashlib.sha256("".join(open_nodes[level]).encode()).hexdigest()
            open_nodes[level] = []
            log.append(node)
    return log


def numbered(rows: DataFrame, tree: str, order: list[str], folder: str) -> DataFrame:
    """`rows` with `number`, their place in their tree from 0, and `size`, the tree's rows. Nulls come first; no tree is gathered in one task."""
    spark = rows.sparkSession
    rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    runs = placed.groupBy(F.col(tree).alias("run_tree"), F.col("part").alias("run_part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    # One row for each tree and task that sorted some of it.
    whole = Window.partitionBy("run_tree")
    runs = runs.withColumn("before", F.sum("n").over(whole.orderBy("run_part")) - F.col("n")).withColumn("size", F.sum("n").over(whole))
    return placed.join(runs, (F.col("part") == F.col("run_part")) & F.col(tree).eqNullSafe(F.col("run_tree"))).withColumn(
        "number", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "run_tree", "run_part", "first", "before", "n")


def write_logs(nodes: DataFrame, folder: str) -> DataFrame:
    """(tree, part, size, log): the logs of all builders. `nodes` has (tree, number, size, digest); builders take aligned runs of them."""

    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("number")
        size = nodes["size"][0].as_py()
        log = postorder(nodes["digest"].to_pylist(), height(size))
        return pa.table({"tree": nodes["tree"][:1], "part": nodes["part"][:1], "size": pa.array([-(-size // SPAN)], pa.int64()), "log": ["".join(log)]})

    runs = nodes.select("tree", F.floor(F.col("number") / SPAN).alias("part"), "number", "size", "digest")
    schema = StructType([nodes.schema["tree"], *_fields(nodes, "part long, size long, log string")])
    runs.groupBy("tree", "part").applyInArrow(build, schema).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def with_proofs(nodes: DataFrame, logs: DataFrame) -> DataFrame:
    """`nodes` with `proof`, the siblings on the way up, which the logs hold at known positions, and `top`, the digest of their tree.

    `logs` also has `top`, and as `above` the proof of each log's last node.
    """
    kept = nodes.columns

    def read(nodes: pa.Table, logs: pa.Table) -> pa.Table:
        log, above, leaves = logs["log"][0].as_py(), logs["above"][0].as_py(), nodes.num_rows
        levels = []
        for level in range(height(nodes["size"][0].as_py())):
            places = [DIGEST * position(level, i, leaves) for i in range(-(-leaves // FANOUT**level))]
            levels.append([log[p : p + DIGEST] for p in places])
        proofs = []
        for number in nodes["number"].to_pylist():
            number, proof = number % SPAN, []
            for level in levels:
                first, place = number - number % FANOUT, number % FANOUT
                proof.append({"place": place, "siblings": level[first:number] + level[number + 1 : first + FANOUT]})
                number //= FANOUT
            proofs.append(proof + above)
        kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))
        return nodes.select(kept).append_column("proof", pa.array(proofs, kind)).append_column("top", pa.array([logs["top"][0].as_py()] * leaves, pa.string()))

    schema = StructType([*nodes.schema, *_fields(nodes, f"proof {PROOF}, top string")])
    parts = nodes.withColumn("part", F.floor(F.col("number") / SPAN))
    return parts.groupBy("tree", "part").cogroup(logs.groupBy("tree", "part")).applyInArrow(read, schema)


def _fields(frame: DataFrame, kinds: str) -> StructType:
    return frame.sparkSession.createDataFrame([], kinds).schema


class HashTrees:
    """Hash trees over `nodes` (tree, number, size, digest and more), one for each value of `tree`, as layers of logs: the last nodes of one layer's logs are the leaves of the next."""

    def __init__(self, nodes: DataFrame, folder: str) -> None:
        self.layers, self.tops = [], nodes
        while not self.layers or not self.layers[-1][1].where("size > 1").isEmpty():
            logs = write_logs(self.tops, f"{folder}-{len(self.layers)}")
            self.layers.append((self.tops, logs))
            self.tops = logs.select("tree", F.col("part").alias("number"), "size", F.substring("log", -DIGEST, DIGEST).alias("digest"))

    def proofs(self, above: DataFrame) -> DataFrame:
        """The lowest nodes with `proof` and `top`. `above` has (tree, top, proof): what follows each tree's own proofs."""
        found = above.withColumn("number", F.lit(0))
        for nodes, logs in reversed(self.layers):
            upper = found.select(F.col("tree").alias("of"), F.col("number").alias("at"), F.col("proof").alias("above"), "top")
            found = with_proofs(nodes, logs.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))).drop("of", "at"))
        return found


def membership_proofs(records: DataFrame, group: str, order: str, digest: str, folder: str) -> DataFrame:
    """Each row as the struct `record`, with `leaf`, `subroot`, `root` and `proof`, the digests to hash it with on the way to the root.

    The rows of a group are the leaves of a tree, in ascending order of `order`; sixteen nodes in a row have a parent, the last ones fewer. The
    groups' roots, in order of the groups, are the leaves of the tree above. Nulls come first and are a group of their own. Rows that tie are ordered
    by their digest, so equal rows are leaves of equal content and reruns agree. A table without rows gives none. All columns of `records` come
    back, so hand over keys and digests rather than texts. `folder` takes the intermediate tables, each written once.
    """
    spark = records.sparkSession
    leaves = records.select(F.col(group).alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("record"))
    leaves.write.parquet(f"{folder}/leaves")  # hashes are made once, though the sort looks at its input twice
    leaves = numbered(spark.read.parquet(f"{folder}/leaves"), "tree", ["key", "digest"], f"{folder}/sorted").drop("key")
    groups = HashTrees(leaves, f"{folder}/group-logs")
    subroots = groups.tops.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    all_groups = HashTrees(numbered(subroots, "tree", ["name"], f"{folder}/subroots"), f"{folder}/root-logs")
    root = all_groups.tops.select("tree", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof"))
    above = all_groups.proofs(root).select(F.col("name").alias("tree"), F.col("digest").alias("top"), "proof")
    return groups.proofs(above).select(
        "record", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(_only(root)).alias("root"), "proof")


def _only(root: DataFrame) -> str | None:
    row = root.first()
    return row.top if row else None
