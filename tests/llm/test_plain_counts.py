"""Quality figures, source targets and preference turns against plain versions, on rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarflow.llm.compression_bands import compression_quality
from cellarflow.llm.curriculum import mix_sources, word_count
from cellarflow.llm.preference_pairs import preference_turns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed=5, n=120):
    random = np.random.default_rng(seed)
    vocabulary = ["the", "of", "é#", "a|b", "word", "x" * 30, "ß", "$5"] + [f"w{i}" for i in range(40)]
    made = [" ".join(random.choice(vocabulary[: random.integers(2, 48)], random.integers(0, 60))).replace(" w1 ", "\n") for _ in range(n)]
    return [None, "", " \n \n", "same line\nsame line\n same line\n\n\nsame line", *made, made[3] + "\n" + made[3], "again and again " * 5000]


def test_quality_figures(spark):
    expected = Counter()
    for text in texts():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in twice for k in range(8)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected[(len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated, len(words) < 20 or 100 * repeated > 30 * len(words))] += 1
    found = compression_quality(spark.createDataFrame([(t,) for t in texts()], "text string")).select(
        *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))).collect()
    assert Counter(map(tuple, found)) == expected


def plain_targets(sizes):
    """Weights 5, 2, 1 by turn share half as much again as all sizes; nobody gets over twice its size, and what is left over is shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, targets, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] >= 2 * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_sources}
        for s in full:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
        open_sources -= full
    return targets


@pytest.mark.parametrize("n_sources", [1, 2, 7])
def test_source_targets(spark, n_sources):
    random = np.random.default_rng(n_sources)
    rows = [(i, "w " * int(random.integers(0, 50)), [None, "é", "a", "B", "b", "", "zz"][int(random.integers(0, n_sources) ** 2 / n_sources)]) for i in range(900)]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), word_count(F.col("text"))).select("document.source", "size", "source_size", "target", "taken").collect()
    targets, taken = plain_targets(sizes), defaultdict(int)
    for r in found:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert len(found) == len(rows) and all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_preference_turns_keep_the_common_start_once(spark):
    random = np.random.default_rng(3)
    turns = lambda: [("user" if i % 2 == 0 else "assistant", str(random.integers(0, 3))) for i in range(random.integers(1, 6))]
    pairs = {i: (turns(), turns()) for i in range(200)}
    side = lambda k: spark.createDataFrame([(i, t, role, text) for i, both in pairs.items() for t, (role, text) in enumerate(both[k])], "conv_id long, turn int, role string, text string")
    found = defaultdict(lambda: defaultdict(list))
    for r in preference_turns(side(0), side(1)).collect():
        found[r.conv_id][r.part].append((r.turn, r.rendered, r.learned))
    for i, (chosen, rejected) in pairs.items():
        common = next((k for k, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        expected = {"prompt": chosen[:common], "chosen": chosen[common:], "rejected": rejected[common:]}
        laid_out = {part: [(f"<|{role}|>\n{text}\n<|end|>\n", part != "prompt" and role == "assistant") for role, text in rows] for part, rows in expected.items() if rows}
        assert {part: [t[1:] for t in sorted(rows)] for part, rows in found[i].items()} == laid_out
