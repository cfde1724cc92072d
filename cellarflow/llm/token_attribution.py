"""Count the tokens of each section of a document, by the character offsets of the whole document's tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellarflow.llm.batches import split_words, text_groups
from cellarflow.llm.word_tokens import shared_encoder

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Characters:
    """The characters of several texts in a row, each named by its number among all of them."""

    def __init__(self, texts: pa.Array):
        self.data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
        self.number = np.cumsum((self.data & 0xC0) != 0x80) - 1  # of the character that holds a byte
        ends = np.cumsum(np.asarray(pc.utf8_length(texts)), dtype=np.int64)
        self.text_starts, self.text_ends = np.concatenate([[0], ends[:-1]]).astype(np.int64), ends
        self.firsts = np.zeros(len(self.data) + 1, bool)  # a text starts at this byte
        self.firsts[np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts)))])] = True

    def word_starts(self) -> np.ndarray:
        word = ~SPACES[self.data]
        after_space = np.concatenate([[True], ~word])[: len(word)] | self.firsts[:-1]
        return self.number[np.flatnonzero(word & after_space)]


def line_sections(characters: Characters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first character, end) of every line; an empty text is one empty line."""
    breaks = characters.number[np.flatnonzero(characters.data == 10)]
    texts = np.arange(len(characters.text_starts))
    of_break = np.searchsorted(characters.text_ends, breaks, side="right")
    ends = np.lexsort((np.concatenate([breaks, characters.text_ends]), np.concatenate([of_break, texts])))
    starts = np.lexsort((np.concatenate([characters.text_starts, breaks + 1]), np.concatenate([texts, of_break])))
    return (np.concatenate([texts, of_break])[starts], np.concatenate([characters.text_starts, breaks + 1])[starts],
            np.concatenate([breaks, characters.text_ends])[ends])


def passage_sections(characters: Characters, most: int = 1000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first character, end) of every line, longer ones cut into passages of `most` characters wherever that falls, so tokens may cross a cut."""
    texts, firsts, ends = line_sections(characters)
    pieces = np.maximum(-(-(ends - firsts) // most), 1)
    line = np.repeat(np.arange(len(texts)), pieces)
    starts = firsts[line] + most * (np.arange(len(line)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return texts[line], starts, np.minimum(starts + most, ends[line])


def attribute(begins: np.ndarray, ends: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section that each token counts for, or -1, and whether the token reaches beyond that section.

    Tokens and sections are spans [begin, end) and [first, last), in order, sections without overlap. A token counts
    for the section that has most of its characters, of equals for the earlier.
    """
    low = np.searchsorted(lasts, begins, side="right")
    high = np.searchsorted(firsts, ends, side="left") - 1
    best, most = np.full(len(begins), -1), np.zeros(len(begins), np.int64)
    for step in range(int((high - low).max(initial=-1)) + 1):
        at = np.flatnonzero(low + step <= high)
        section = low[at] + step
        overlap = np.minimum(ends[at], lasts[section]) - np.maximum(begins[at], firsts[section])
        better = overlap > most[at]
        best[at[better]], most[at[better]] = section[better], overlap[better]
    return best, (best >= 0) & (most < ends - begins)


def section_tokens(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   sections: Callable[[Characters], tuple] = line_sections) -> DataFrame:
    """(key, section, first_char, end_char, n_tokens, n_crossing) for every section of every text.

    Each whole text is encoded once. Its tokens' character spans meet the spans of its sections, by
    default its lines, in one ordered pass; `n_crossing` of the section's tokens reach beyond it.
    Tokens outside all sections count for none, and no token counts twice. Null texts are empty ones. Rows with
    null or equal keys stay rows of their own. `tokenizer` is the JSON text of a tokenizer that works word by word.
    """
    rows = documents.select(key, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, offsets=True)
        for batch in batches:
            for start, length in text_groups(batch.column(1)):
                texts = pc.fill_null(batch.column(1).slice(start, length), "")
                characters = Characters(texts)
                sizes, _, spans = encoder.encode(split_words(texts))
                spans = spans + np.repeat(characters.word_starts(), sizes)[:, None]
                owners, firsts, lasts = sections(characters)
                found, crossing = attribute(spans[:, 0], spans[:, 1], firsts, lasts)
                n_tokens = np.bincount(found[found >= 0], minlength=len(owners))
                n_crossing = np.bincount(found[crossing], minlength=len(owners))
                number = np.arange(len(owners)) - np.searchsorted(owners, owners)
                offset = characters.text_starts[owners]
                columns = [pa.array(x.astype(np.int64)) for x in (number, firsts - offset, lasts - offset, n_tokens, n_crossing)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, length).take(pa.array(owners)), *columns],
                                                 names=["key", "section", "first_char", "end_char", "n_tokens", "n_crossing"])

    kind = f"key {rows.schema[0].dataType.simpleString()}, section long, first_char long, end_char long, n_tokens long, n_crossing long"
    return rows.mapInArrow(count, kind)
