"""Score texts for quality with a factorisation machine over words, structure and metadata, learned from labelled texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.batches import Words, split_words, text_groups

#: Features are hashed to this many places.
PLACES = 1 << 15
FACTORS = 8
#: The value of each figure of structure and metadata.
STRUCTURE = 0.5
#: ASCII characters whose share of a text tells prose from markup and noise, by kind.
KINDS = {"marks": "#*$%&|<>", "pauses": ".,;:!?", "digits": string.digits, "capitals": string.ascii_uppercase, "small letters": string.ascii_lowercase, "spaces": string.whitespace}


@dataclass
class Features:
    """The features of several texts: text i has places[starts[i]:starts[i + 1]], each with a value. No text is without one."""

    starts: np.ndarray
    places: np.ndarray
    values: np.ndarray


def structure(texts: pa.Array, words: Words, variety: np.ndarray) -> dict[str, np.ndarray]:
    """Figures of each text's structure, rounded to steps, so that each step can have a weight of its own. `variety` has the number of different words."""
    counts, owners = words.counts, words.owners
    share = lambda part, whole: np.round(20 * np.sqrt(part / np.maximum(whole, 1)))
    size = lambda x: np.round(2 * np.log2(x + 1))
    chars = np.asarray(pc.utf8_length(texts)).astype(float)
    sizes = np.asarray(pc.binary_length(texts)).astype(np.int64)
    ends, kinds = np.cumsum(sizes), np.zeros(256, np.uint8)
    for kind, characters in enumerate(KINDS.values(), 1):
        kinds[list(characters.encode())] = kind
    found_kinds = kinds[np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)]
    of_kind = [np.searchsorted(np.flatnonzero(found_kinds == kind), [ends - sizes, ends]) for kind in range(1, len(KINDS) + 1)]
    found = {name: share(last - first, chars) for name, (first, last) in zip(KINDS, of_kind)}
    again = np.append(False, (words.codes[1:] == words.codes[:-1]) & (owners[1:] == owners[:-1]))[: len(owners)]
    return found | {"size": size(chars), "words": size(counts), "word length": size(chars / np.maximum(counts, 1)), "lines": size(np.asarray(pc.count_substring(texts, "\n"))),
                    "repeats": share(np.bincount(owners[again], minlength=len(texts)), counts), "variety": share(variety, counts)}


def features(texts: pa.Array, metadata: dict[str, np.ndarray]) -> Features:
    """Each text's different words, in lower case, its structure, and the size of each number in `metadata`.

    The words' values have a length of one together, so long texts weigh no more than short ones.
    """
    words, n = split_words(pc.ascii_lower(texts)), len(texts)
    places_of = lambda names: pd.util.hash_array(names.astype(object), categorize=False).astype(np.int64) % PLACES
    if len(words.codes):
        pairs = np.sort(words.owners * PLACES + places_of(words.distinct.to_numpy(zero_copy_only=False))[words.codes])
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    else:
        pairs = np.zeros(0, np.int64)
    owners, variety = pairs // PLACES, np.bincount(pairs // PLACES, minlength=n)
    figures = structure(texts, words, variety) | {name: np.nan_to_num(np.round(2 * np.log2(np.maximum(column, 0) + 1)), nan=-1) for name, column in metadata.items()}
    places = np.concatenate([pairs % PLACES, *(places_of(np.char.add(f"{name}\n", steps.astype(int).astype(str))) for name, steps in figures.items())])
    values = np.concatenate([variety[owners] ** -0.5, np.full(n * len(figures), STRUCTURE)])
    order = np.argsort(np.concatenate([owners, np.tile(np.arange(n), len(figures))]), kind="stable")
    return Features(np.concatenate([[0], np.cumsum(variety + len(figures))]), places.astype(np.int32)[order], values.astype(np.float32)[order])


@dataclass
class FactorisationMachine:
    """bias + the sum of weights * x + the sum over all pairs of features of (their factors' product) * x * y."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, of: Features) -> tuple[np.ndarray, np.ndarray]:
        """Each text's value, and the sum of its factors. The pairs' sum is half of (the sum's square less the sum of squares), so that no pair is looked at."""
        if len(of.starts) == 1:
            return np.zeros(0), np.zeros((0, FACTORS))
        parts = self.factors[of.places] * of.values[:, None]
        sums = np.add.reduceat(parts, of.starts[:-1])
        squares = np.add.reduceat((parts**2).sum(axis=1), of.starts[:-1])
        return self.bias + np.add.reduceat(self.weights[of.places] * of.values, of.starts[:-1]) + ((sums**2).sum(axis=1) - squares) / 2, sums

    def scores(self, of: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(of)[0].astype(float)))


def fit(of: Features, labels: np.ndarray, steps: int = 600, batch: int = 128, step: float = 0.1, shrink: float = 1e-4) -> FactorisationMachine:
    """Learn by gradient steps that get shorter for features seen often. The same rows in the same order give the same machine."""
    random = np.random.default_rng(0)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(PLACES, np.float32), random.normal(0, 0.05, (PLACES, FACTORS)).astype(np.float32))
    seen, seen_factors = np.full(PLACES, 1e-3, np.float32), np.full((PLACES, FACTORS), 1e-3, np.float32)
    for _ in range(-(-steps * batch // max(len(labels), batch)) if len(labels) else 0):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            sizes = of.starts[rows + 1] - of.starts[rows]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(starts[-1]) + np.repeat(of.starts[rows] - starts[:-1], sizes)
            some = Features(starts, of.places[at], of.values[at])
            margins, sums = machine.margins(some)
            error = np.repeat((1 / (1 + np.exp(-margins)) - labels[rows]) / len(rows), sizes) * some.values
            gradient = np.bincount(some.places, error, PLACES) + shrink * machine.weights
            parts = error[:, None] * (np.repeat(sums, sizes, axis=0) - machine.factors[some.places] * some.values[:, None])
            factors = np.stack([np.bincount(some.places, p, PLACES) for p in parts.T], axis=1) + shrink * machine.factors
            seen += gradient**2
            seen_factors += factors**2
            machine.weights -= (step * gradient / np.sqrt(seen)).astype(np.float32)
            machine.factors -= (step * factors / np.sqrt(seen_factors)).astype(np.float32)
    return machine


def _features_of(batch: pa.RecordBatch, text: int, metadata: dict[str, int]) -> Iterator[tuple[int, int, Features]]:
    for start, length in text_groups(batch.column(text)):
        numbers = {name: batch.column(i).slice(start, length).cast(pa.float64()).to_numpy(zero_copy_only=False) for name, i in metadata.items()}
        yield start, length, features(pc.fill_null(batch.column(text).slice(start, length), ""), numbers)


def learn_quality(documents: DataFrame, labels: DataFrame, label: str, text: str = "text", metadata: tuple[str, ...] = (), key: str = "doc_id", most_rows: int = 16_000) -> FactorisationMachine:
    """A machine fitted to documents whose `label` is 0 or 1, at most `most_rows` of them: those whose keys have the least hashes.

    So the fit takes the same time at any size. It runs where the job is started, on hashed features, never on texts. Without labelled rows each text gets 0.5.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.xxhash64(key).alias("order"), F.col(key).alias("wanted"), F.col(label).cast("double").alias("label")).orderBy("order").limit(most_rows)
    wanted = documents.select(F.col(key).alias("of"), text, *metadata).join(F.broadcast(chosen), F.col("of") == F.col("wanted")).select("order", "label", text, *metadata)
    columns = {name: i for i, name in enumerate(metadata, 3)}

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length, found in _features_of(batch, 2, columns):
                lists = [pa.ListArray.from_arrays(found.starts.astype(np.int32), pa.array(x)) for x in (found.places, found.values)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(start, length) for i in (0, 1)), *lists], names=["order", "label", "places", "values"])

    rows = wanted.mapInArrow(spell, "order long, label double, places array<int>, values array<float>").toArrow().sort_by("order")
    places, values = (rows[c].combine_chunks() for c in ("places", "values"))
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(places).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return fit(Features(starts, places.flatten().to_numpy(), values.flatten().to_numpy()), rows["label"].to_numpy())


def score_quality(documents: DataFrame, machine: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = ()) -> DataFrame:
    """Each row as the struct `document`, with `score`, the chance from 0 to 1 that its label would be 1.

    Null texts are scored as empty ones, and null numbers have a step of their own. Only `text` and `metadata` are looked at, so equal texts have equal scores.
    """
    at, columns = documents.columns.index(text), {name: documents.columns.index(name) for name in metadata}
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.StructArray.from_arrays(batch.columns, names=[str(i) for i in range(batch.num_columns)])
            for start, length, found in _features_of(batch, at, columns):
                yield pa.RecordBatch.from_arrays([rows.slice(start, length), pa.array(shared.value.scores(found))], names=["document", "score"])

    return documents.mapInArrow(score, f"document {documents.schema.simpleString()}, score double")
