"""The quality classifier on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cellarflow.llm.quality_classifier import FACTORS, PLACES, FactorisationMachine, features, learn_quality, score_quality

KIND = "doc_id long, text string, size long, score double, document string"


def made_up(seed, good):
    random.seed(seed)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 8))) for _ in range(random.randint(5, 80))]
    return " ".join(words) + "." if good else " | ".join(w.upper() for w in words)


@pytest.mark.parametrize("texts", [["a b b C", "", "ä ö a b", "x"], [""], []])
def test_pairs_are_summed_without_looking_at_them(texts):
    of = features(pa.array(texts, pa.string()), {"size": np.array([float("nan"), 1, 2, 3][: len(texts)])})
    dice = np.random.default_rng(1)
    machine = FactorisationMachine(0.5, dice.normal(size=PLACES).astype(np.float32), dice.normal(size=(PLACES, FACTORS)).astype(np.float32))
    for i, margin in enumerate(machine.margins(of)[0]):
        at = range(of.starts[i], of.starts[i + 1])
        pairs = sum(machine.factors[of.places[a]] @ machine.factors[of.places[b]] * of.values[a] * of.values[b] for a in at for b in at if a < b)
        assert margin == pytest.approx(0.5 + sum(machine.weights[of.places[a]] * of.values[a] for a in at) + pairs, abs=1e-3)
    assert len(of.starts) == len(texts) + 1


def test_held_out_texts(spark):
    rows = [(i, made_up(i, i % 3 > 0), i, None, "x") for i in range(600)]
    labels = spark.createDataFrame([(i, None if i % 7 == 0 else int(i % 3 > 0)) for i in range(400)], "doc_id long, good int")
    odd = [(900, None, None, 0.0, ""), (901, "", 1, None, ""), (902, "word " * 100_000, 5, None, None), (None, rows[1][1], 1, None, None), (5, "twice", 0, 0.0, ""), (5, "twice", 0, 0.0, "")]
    documents = spark.createDataFrame(rows + odd, KIND)
    machine = learn_quality(documents, labels, "good", metadata=("size",))
    found = score_quality(documents, machine, metadata=("size",)).select("document.*", "score").toPandas()
    found.columns = ["doc_id", "text", "size", "own", "document", "score"]
    assert len(found) == len(rows) + len(odd) and found.score.between(0, 1).all()
    new = found[found.doc_id.between(400, 599)]
    assert ((new.score >= 0.5) == (new.doc_id % 3 > 0)).mean() >= 0.95
    again = learn_quality(documents.repartition(7), labels.repartition(3), "good", metadata=("size",))
    assert again.bias == machine.bias and (again.weights == machine.weights).all() and (again.factors == machine.factors).all()


@pytest.mark.parametrize("rows", [[], [(1, "text", 3, None, None)]])
def test_without_labels(spark, rows):
    documents = spark.createDataFrame(rows, KIND)
    machine = learn_quality(documents, spark.createDataFrame([], "doc_id long, good int"), "good")
    assert [round(r.score, 1) for r in score_quality(documents, machine).collect()] == [0.5] * len(rows)
