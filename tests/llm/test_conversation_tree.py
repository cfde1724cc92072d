"""The tree of shared first turns against a plain count, on conversations made up for the tests."""

import hashlib
import random

import pytest

from cellarflow.llm.conversation_tree import ordered_turns, shared_starts

KIND = "conv_id long, turns array<struct<role: string, text: string>>, key string, depth string"


def plain_tree(conversations):
    """{(least member, depth): the other figures} for {key: turns} in a list of pairs."""
    members = {}
    for key, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((key, len(turns)))
    children, branch = {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        branch[node] = (sum(branch[c][0] for c in below) or 1, saved + sum(branch[c][1] for c in below))
    least = {node: min(k for k, _ in found) for node, found in members.items()}
    return sorted((least[node], len(node), least[node[:-1]] if node else None, len(found), len(children.get(node, [])), *branch[node],
                   hashlib.sha256(",".join(str(k) for k, n in sorted(found) if n == len(node)).encode()).hexdigest()) for node, found in members.items())


def key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("run_bits", [1, 3, 14])
def test_equals_plain_count(spark, scratch_dir, run_bits):
    random.seed(4)
    turns = [("user", "hi"), ("user", ""), ("assistant", "long answer"), ("user", "é" * 9)]
    made = [(i, [random.choice(turns[:2] if random.random() < 0.8 else turns) for _ in range(random.choice([0, 1, 2, 3, 9]))]) for i in range(60)]
    made += [(100 + i, turns * 2) for i in range(25)] + [(7, turns)]
    rows = [(k, t, "x", "y") for k, t in made] + [(None, turns, "x", "y")]
    found = shared_starts(spark.createDataFrame(rows, KIND).repartition(5), scratch_dir + "/t", run_bits=run_bits).collect()
    assert sorted(map(tuple, found), key=key) == sorted(plain_tree(made), key=key)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, []), (2, [])], [(3, [(None, None)]), (2, [("", "")])]])
def test_few_turns(spark, scratch_dir, rows):
    found = shared_starts(spark.createDataFrame(rows, KIND.split(", key")[0]), scratch_dir + "/t").collect()
    expected = plain_tree([(k, [(r or "", t or "") for r, t in turns or []]) for k, turns in rows])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_order_of_turns(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 2, "a", None), (1, 2, "a", None), (2, 1, "user", "é")]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {1: [("", "first"), ("a", ""), ("a", ""), ("b", "x")], 2: [("user", "é")]}
