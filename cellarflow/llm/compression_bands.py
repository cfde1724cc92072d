"""Text quality by compression: reject text that compresses far better or far worse than prose of its length."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from cellarflow.llm.batches import Words, measure_texts, split_words

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
CHUNK_BYTES = 4096
#: The share of a text's chunks that may lie outside their band.
MAX_BAD_CHUNKS = 0.25
#: (bytes below which the band holds, lowest ratio, highest ratio). A ratio is bytes by compressed
#: bytes. Short texts hardly compress, since the frame and the tables cost more than repeats save.
#: Random letters and digits reach about 1.3 at any length, prose in European languages 1.5 to 3.
BANDS = [
    (128, 0.0, 2.0),
    (256, 1.0, 2.5),
    (1024, 1.15, 3.0),
    (4096, 1.35, 3.5),
    (32768, 1.45, 4.0),
    (float("inf"), 1.5, 5.0),
]

FIELDS = (
    StructType()
    .add("n_words", LongType())
    .add("word_chars", LongType())
    .add("n_symbols", LongType())
    .add("n_dup_lines", LongType())
    .add("n_repeat_words", LongType())
    .add("base_failed", BooleanType())
    .add("kept", BooleanType())
    .add("ratio", DoubleType())
    .add("bad_chunks", DoubleType())
)


def compression_quality(documents: DataFrame, text: str = "text", bands: list[tuple] = BANDS) -> DataFrame:
    """Each row of `documents` as the struct `document`, with its figures and verdict in the struct `measures`.

    A text fails the base rules with under 20 words, or if over 30 % of its words lie in 8-word windows
    that it has twice or more. Of the rest, it is kept if its zstandard ratio lies in the band for its
    length and at most a quarter of its 4 KiB chunks, the shorter last one included, lie outside the band for theirs. Null and empty
    texts have no words, a ratio of 0 and are not kept. Equal rows get equal verdicts, each its own row.
    """
    return measure_texts(documents, text, FIELDS, lambda texts: text_figures(texts, bands))


def text_figures(texts: pa.Array, bands: list[tuple] = BANDS) -> dict:
    words = split_words(texts)
    n_words, n_repeat = words.counts, _words_in_repeated_windows(words)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    ratio, bad = _ratios(texts, bands)
    lengths = np.asarray(pc.binary_length(texts))
    return {
        "n_words": n_words,
        "word_chars": _sums(np.asarray(pc.utf8_length(words.distinct))[words.codes], words.starts),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]"),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & _in_band(lengths, ratio, bands) & (bad <= MAX_BAD_CHUNKS),
        "ratio": ratio,
        "bad_chunks": bad,
    }


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _words_in_repeated_windows(words: Words) -> np.ndarray:
    """How many words of each text lie in a window that the text has at least twice."""
    codes, owners = words.codes, words.owners
    n = len(codes) - WINDOW_WORDS + 1
    if n < 1:
        return np.zeros(len(words.starts) - 1, np.int64)
    values = np.random.default_rng(1).integers(1, 2**63, len(words.distinct), dtype=np.uint64)[codes]
    keys = owners[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(WINDOW_WORDS):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + (values[i : i + n] ^ (values[i : i + n] >> np.uint64(29)))
    whole = np.flatnonzero(owners[:n] == owners[WINDOW_WORDS - 1 :])
    found = whole[pd.Series(keys[whole]).duplicated(keep=False).to_numpy()]
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[found] += 1
    edges[found + WINDOW_WORDS] -= 1
    return _sums(np.cumsum(edges[:-1]) > 0, words.starts)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    lists = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    lines = lists.values.dictionary_encode()
    starts = np.asarray(lists.offsets) - (lists.offsets[0].as_py() if len(texts) else 0)
    codes = np.asarray(lines.indices).astype(np.int64)
    owners = np.repeat(np.arange(len(texts)), np.diff(starts))
    again = pd.Series(owners * (len(lines.dictionary) + 1) + codes).duplicated().to_numpy()
    worded = np.asarray(pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]"))
    return _sums(again & worded[codes], starts)


def _ratios(texts: pa.Array, bands: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ratio, and the share of its chunks that lie outside the band for their length; a text of one chunk has none."""
    packer = zstandard.ZstdCompressor(level=3)
    ratio, bad = np.zeros(len(texts)), np.zeros(len(texts))
    for i, text in enumerate(texts.cast(pa.large_binary())):
        data = text.as_buffer()
        if data.size:
            ratio[i] = data.size / len(packer.compress(data))
        if data.size > CHUNK_BYTES:
            chunks = [data.slice(at, min(CHUNK_BYTES, data.size - at)) for at in range(0, data.size, CHUNK_BYTES)]
            lengths = np.array([chunk.size for chunk in chunks])
            bad[i] = np.mean(~_in_band(lengths, lengths / [len(packer.compress(chunk)) for chunk in chunks], bands))
    return ratio, bad


def _in_band(lengths: np.ndarray, ratios: np.ndarray, bands: list[tuple]) -> np.ndarray:
    below, lowest, highest = map(np.array, zip(*bands))
    band = np.searchsorted(below, lengths, side="right")
    return (ratios >= lowest[band]) & (ratios <= highest[band])
