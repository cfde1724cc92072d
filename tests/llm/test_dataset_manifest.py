"""Membership proofs against a hash tree built plainly, on rows made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellarflow.llm.dataset_manifest import folded, height, membership_proofs, position, postorder, record_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(digests):
    """(root, each leaf's siblings from the lowest level up) of a tree in which sixteen nodes share a parent."""
    level, members, siblings = list(digests), [[i] for i in range(len(digests))], defaultdict(list)
    while len(level) > 1:
        for start in range(0, len(level), 16):
            for i in range(start, min(start + 16, len(level))):
                for leaf in members[i]:
                    siblings[leaf] += level[start:i] + level[i + 1 : start + 16]
        members = [sum(members[i : i + 16], []) for i in range(0, len(level), 16)]
        level = [sha(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], siblings


def plain_manifest(rows):
    """{(key, leaf): (subroot, root, sha256 of the proof's siblings)} for rows (key, group, leaf)."""
    groups = defaultdict(list)
    for key, group, leaf in rows:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_proofs([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, upper = plain_proofs([trees[g][0] for g in names])
    return {(key, leaf): (trees[g][0], root, sha(*trees[g][1][i], *upper[names.index(g)]))
            for g in names for i, (_, key, leaf) in enumerate(sorted(groups[g]))}


@pytest.mark.parametrize("size", [1, 2, 16, 17, 256, 300, 4096])
def test_positions(size):
    digests = [str(i) for i in range(size)]
    log = postorder(digests, height(size))
    level = digests
    for depth in range(height(size) + 1):
        assert [log[position(depth, i, size)] for i in range(len(level))] == level
        level = [sha(*level[i : i + 16]) for i in range(0, len(level), 16)]
    assert len(log) == position(height(size), 0, size) + 1


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {None: 1, "é": 2, "z": 17, "": 3}, {"a": 4097, None: 40, "B": 256}])
def test_proofs(spark, scratch_dir, sizes):
    rows = [(i * 7 % 5003, group, sha(str(i), str(group))) for group, n in sizes.items() for i in range(n)]
    records = spark.createDataFrame(rows, "proof int, root string, number string")  # names that the operation uses itself
    siblings = F.flatten(F.transform("proof", lambda step: step.siblings))
    found = membership_proofs(records, "root", "proof", "number", scratch_dir + "/m").select(
        "record.*", "leaf", "subroot", F.col("root").alias("top"), F.sha2(F.array_join(siblings, ""), 256).alias("siblings"), folded(F.col("leaf"), F.col("proof")).alias("folded"))
    found = [tuple(r) for r in found.collect()]
    assert {(key, leaf): (subroot, top, siblings) for key, _, _, leaf, subroot, top, siblings, _ in found} == (plain_manifest(rows) if rows else {})
    assert len(found) == len(rows) and all(r[-1] == r[-3] for r in found)


def test_changed_and_repeated_rows(spark, scratch_dir):
    rows = [(1, "x", "Text"), (1, "x", "Text"), (None, "x", "other"), (2, None, None), (3, None, "")]
    records = spark.createDataFrame(rows, "id long, source string, text string").withColumn("leaf", record_digest(F.col("id"), F.col("text")))
    assert {(r.id, r.leaf) for r in records.collect()} == {(1, sha("1:14:Text")), (None, sha("-5:other")), (2, sha("1:2-")), (3, sha("1:30:"))}
    found = membership_proofs(records, "source", "id", "leaf", scratch_dir + "/m")
    changed = record_digest(F.col("record.id"), F.upper("record.text"))
    checked = found.select("record.id", (folded(changed, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert sorted(((r.id or 0), r.same) for r in checked) == [(0, False), (1, False), (1, False), (2, True), (3, True)]
