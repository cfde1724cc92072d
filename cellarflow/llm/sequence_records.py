"""Token sequences as length-delimited binary records with checksums and an offset index.

A folder holds `manifest/` (Parquet, one row for each file) and pairs of files:

* `*.records`: for each document the length of its data (8 bytes), the masked CRC-32 of these
  8 bytes (4 bytes), the data, and the masked CRC-32 of the data (4 bytes), all little-endian. Data is
  the sequence of token ids, each as an unsigned number of `id_bytes` bytes.
* `*.index`: for each record, in the same order, its document's number (8 bytes), 1 or 0 for
  whether the document has a number (1 byte), the record's offset (8 bytes) and its number of ids (8 bytes).
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarflow.llm.batches import GROUP_BYTES, split_words, text_groups
from cellarflow.llm.word_tokens import WordEncoder, shared_encoder, tokens_per_text

INDEX = np.dtype([("key", "<i8"), ("has_key", "u1"), ("offset", "<u8"), ("n_ids", "<u8")])
READ_BYTES = 8 << 20


def masked_checksum(data) -> int:
    """CRC-32, rotated and shifted, so that a checksum of data that holds checksums stays meaningful."""
    value = zlib.crc32(data)
    return (((value >> 15) | (value << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return b"".join([length, masked_checksum(length).to_bytes(4, "little"), data, masked_checksum(data).to_bytes(4, "little")])


def unframe(record) -> bytes:
    """The data of one record; ValueError if a length or checksum is wrong."""
    record = memoryview(record)
    length = int.from_bytes(record[:8], "little")
    data = record[12 : 12 + length]
    sums = [int.from_bytes(record[at : at + 4], "little") for at in (8, 12 + length)]
    if len(record) != length + 16 or sums != [masked_checksum(record[:8]), masked_checksum(data)]:
        raise ValueError("a record is damaged")
    return bytes(data)


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """The folder's address as Arrow spells it. A path without a scheme is in Spark's default store, not on each machine's own disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.toUri().getScheme():
        path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return re.sub("^s3[an]:", "s3:", path.toString())


def write_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append `end_id`, and write the sequences to `folder` in ascending order of `key`.

    `tokenizer` is the JSON text of a tokenizer that works word by word. Null texts count as empty
    and give a sequence of the end id alone; null keys come first; rows with equal keys are
    ordered by their text. Each attempt of a task writes files of its own and only those that the manifest
    names count, so a lost executor leaves no half-written or doubled records.
    """
    id_bytes = 2 if _vocabulary(tokenizer) <= 1 << 16 else 4
    store_uri = arrow_uri(documents.sparkSession, folder)
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    rows = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store, name, offset, n_ids, n = shared_encoder(tokenizer), None, "", 0, 0, 0
        for batch in batches:
            for start, length in text_groups(batch.column(1), 2 * GROUP_BYTES):
                if store is None:
                    at, base = fs.FileSystem.from_uri(store_uri)
                    at.create_dir(base)
                    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
                    store = at.open_output_stream(f"{base}/{name}.records"), at.open_output_stream(f"{base}/{name}.index")
                ids, starts = encoded(batch.column(1).slice(start, length), encoder, end_id)
                ids, keys = ids.astype(f"<u{id_bytes}"), batch.column(0).slice(start, length)
                entries = np.zeros(length, INDEX)
                entries["key"], entries["has_key"] = pc.fill_null(keys, 0), np.asarray(keys.is_valid())
                entries["n_ids"] = np.diff(starts)
                sizes = entries["n_ids"].astype(np.int64) * id_bytes + 16
                entries["offset"] = offset + np.cumsum(sizes) - sizes
                store[0].write(b"".join(frame(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])))
                store[1].write(entries.tobytes())
                offset, n_ids, n = offset + int(sizes.sum()), n_ids + len(ids), n + length
        if store:
            store[0].close(), store[1].close()
            row = {"part": [TaskContext.get().partitionId()], "name": [name], "id_bytes": [id_bytes], "n_documents": [n], "n_ids": [n_ids]}
            yield pa.RecordBatch.from_pydict(row)

    written = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "part long, name string, id_bytes long, n_documents long, n_ids long")
    written.write.parquet(f"{folder}/manifest")


def encoded(texts: pa.Array, encoder: WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with the end id, and where each text's ids start."""
    words = split_words(texts)
    sizes, ids, _ = encoder.encode(words)
    starts = tokens_per_text(words, sizes)
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def _vocabulary(tokenizer: str) -> int:
    return shared_encoder(tokenizer).tokenizer.get_vocab_size(with_added_tokens=True)


def read_records(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """(key, start, n_tokens, ids) for every record of `folder`, checked against its checksums.

    `start` is the number of ids before the record in the whole folder, `ids` holds the sequence as
    little-endian unsigned 32-bit numbers. With a seed, each file's records are read in random order by the index.
    """
    store_uri = arrow_uri(spark, folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = spark.read.parquet(f"{folder}/manifest").withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, base = fs.FileSystem.from_uri(store_uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with at.open_input_file(f"{base}/{file['name']}.index") as index:
                entries = np.frombuffer(index.read(), INDEX)
            starts = file["first"] + np.cumsum(entries["n_ids"]).astype(np.int64) - entries["n_ids"].astype(np.int64)
            sizes = entries["n_ids"].astype(np.int64) * file["id_bytes"] + 16
            order = np.arange(len(entries)) if shuffle_seed is None else np.random.default_rng([shuffle_seed, file["part"]]).permutation(len(entries))
            with at.open_input_file(f"{base}/{file['name']}.records") as records:
                for group in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // READ_BYTES)) + 1):
                    if shuffle_seed is None:
                        first = int(entries["offset"][group[0]])
                        block = memoryview(records.read_at(int(sizes[group].sum()), first))
                        found = [block[a - first : a - first + s] for a, s in zip(entries["offset"][group].tolist(), sizes[group].tolist())]
                    else:
                        found = [records.read_at(s, a) for a, s in zip(entries["offset"][group].tolist(), sizes[group].tolist())]
                    ids = [np.frombuffer(unframe(r), f"<u{file['id_bytes']}").astype("<u4").tobytes() for r in found]
                    keys = pa.array(entries["key"][group], mask=entries["has_key"][group] == 0)
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(starts[group]), pa.array(entries["n_ids"][group].astype(np.int64)), pa.array(ids, pa.binary())],
                        names=["key", "start", "n_tokens", "ids"])

    spread = files.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
