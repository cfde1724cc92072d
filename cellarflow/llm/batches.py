"""Measure text columns in Arrow batches of bounded size, and split texts into coded words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Texts are worked on in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 4 << 20


@dataclass
class Words:
    """The words of several texts: text i has codes[starts[i]:starts[i + 1]], which point into distinct."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    bounds, flat = np.asarray(lists.offsets), lists.values
    coded = flat.dictionary_encode()
    codes, distinct = np.asarray(coded.indices), coded.dictionary
    filled = np.asarray(pc.greater(pc.binary_length(distinct), 0))
    keep = filled[codes] if len(codes) else np.zeros(0, bool)
    return Words(np.concatenate([[0], np.cumsum(keep)])[bounds - (bounds[0] if len(bounds) else 0)], codes[keep], distinct)


def text_groups(texts: pa.Array, most: int = GROUP_BYTES, most_rows: int = 4000) -> Iterator[tuple[int, int]]:
    """Row ranges (start, length) of up to `most` bytes and `most_rows` texts; a longer text has a range of its own."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, min(start + most_rows, int(np.searchsorted(sizes, before + most, side="right"))))
        yield start, end - start
        start = end


def measure_texts(documents: DataFrame, text: str, fields: StructType, measure: Callable[[pa.Array], dict]) -> DataFrame:
    """One row per input row with two structs: `document`, the row as it was, and `measures`, what `measure` finds.

    `measure` gets the texts of a group, nulls as empty texts, and returns an array for each of `fields`.
    Since the input columns stay inside their own struct, no name can clash.
    """
    at = documents.columns.index(text)
    kinds = pa.struct([(f.name, _arrow_type(f)) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.StructArray.from_arrays(batch.columns, names=[str(i) for i in range(batch.num_columns)])
            for start, length in text_groups(batch.column(at)):
                found = measure(pc.fill_null(batch.column(at).slice(start, length), ""))
                columns = [pa.array(found[f.name]).cast(k.type) for f, k in zip(fields, kinds)]
                measures = pa.StructArray.from_arrays(columns, fields=list(kinds))
                yield pa.RecordBatch.from_arrays([rows.slice(start, length), measures], names=["document", "measures"])

    schema = StructType([StructField("document", documents.schema), StructField("measures", fields)])
    return documents.mapInArrow(run, schema)


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
