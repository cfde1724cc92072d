"""Each stage of the corpus pipeline on documents made up for the test."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cellarflow.llm.near_duplicates import near_duplicate_groups

KIND = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, found string, document string"
QUESTION = "A train leaves Lyon with 120 people and travels 45 km before 30 people get off at the next small station near the river"


def prose(seed, n=150):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghijklmnop"), random.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(1) + " more words"), (4, None), (5, ""), (6, "spam " * 300), (7, prose(2) + " " + QUESTION + " " + prose(3)),
             (8, prose(4) + " " + QUESTION.replace("120", "97").replace("Lyon", "Graz") + " " + prose(5)), (9, prose(6)), (9, prose(6)), (None, prose(7)), (10, prose(8, 6000))]
    return [(i, t, "en", "web" if i != 9 else None, len(t or ""), "x", "y", "z") for i, t in texts]


@pytest.fixture(params=["rows", "empty"])
def docs(request, spark, rows):
    return spark.createDataFrame(rows if request.param == "rows" else [], KIND)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("data"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(frame):
    return Counter(r.doc_id for r in frame.collect())


@pytest.mark.parametrize("stage, gone", [(corpus_pipeline.good_text, [4, 5, 6]), (corpus_pipeline.without_near_duplicates, [2, 3]), (corpus_pipeline.without_benchmarks, [7, 8])])
def test_filtering_stages(spark, docs, folder, stage, gone):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == Counter({i: n for i, n in ids(docs).items() if i not in gone})


def test_mix_and_records(spark, docs, folder):
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs)) - {4, 5}
    assert ids(corpus_pipeline.binary_records(spark, docs, folder)) == ids(docs)


def test_near_duplicates_equal_those_of_plain_sets(spark, scratch_dir):
    """At least nine in ten of all links at five words in a row are found, on copies with up to every tenth word changed."""
    random, texts = np.random.default_rng(9), []
    for family in range(40):
        words = prose(100 + family, 200).split()
        texts += [" ".join(w if random.random() > rate else "new" + str(random.integers(1e6)) for w in words) for rate in (0, 0.005, 0.01, 0.02, 0.03, 0.05)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if a // 6 == b // 6 and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scratch_dir).collect()}
    assert len(links) > 50 and sum(found[a] == found[b] for a, b in links) >= 0.9 * len(links)
    least = list(range(len(texts)))  # no group is larger than the links make it
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert all(least[found[i]] == least[i] for i in range(len(texts)))
