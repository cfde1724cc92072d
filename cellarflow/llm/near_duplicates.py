"""Find near-duplicate texts with HyperMinHash registers, and group them by links confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.batches import split_words, text_groups
from cellarflow.operators.graph import linked_components

#: Registers are compared in bands of six. Texts with a similarity of 0.8 agree in a band with a chance of
#: 0.26, and in none of 42 with 3 in a million; texts with 0.5 agree in a band with a chance of 0.016.
BANDS, ROWS = 42, 6
REGISTERS = BANDS * ROWS
#: A finer set of registers, of which one bit each is kept to compare candidates where they meet.
SKETCH_BITS = 768
#: Sets of fewer shingles have too few values for estimates from registers.
LEAST_SHINGLES = 64
MANTISSA_BITS = 10
#: The chance that registers of different values are equal: equal leading zeros, then equal mantissas.
COLLISION = 2.0**-MANTISSA_BITS / 3
MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each bit depends on all."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every text's distinct shingles; a text with fewer words has them all as one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)[words.codes]
    owners, counts = words.owners, words.counts
    n = np.minimum(counts, size)[owners]
    left = words.starts[1:][owners] - np.arange(len(owners))
    first = left >= n
    rolled = np.zeros(len(owners), np.uint64)
    for i in range(size):
        part = np.zeros(len(owners), np.uint64)
        part[: len(owners) - i] = hashes[i:]
        rolled = np.where(i < n, mix(rolled * MIX + part + np.uint64(i + 1)), rolled)
    shingles, owners = rolled[first], owners[first]
    new = ~pd.Series(mix(owners.astype(np.uint64) * MIX) ^ shingles).duplicated().to_numpy()
    return owners[new], shingles[new]


def set_names(owners: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """16 bytes that stand for each text's set, whatever the order of its shingles."""
    names = np.zeros((n, 2), np.uint64)
    starts = np.searchsorted(owners, np.arange(n + 1))
    for i, values in enumerate((mix(shingles), mix(shingles ^ MIX))):
        total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        names[:, i] = total[starts[1:]] - total[starts[:-1]]
    return names


def registers(owners: np.ndarray, shingles: np.ndarray, n: int, count: int = REGISTERS) -> np.ndarray:
    """Each text's registers: of the least value in a bucket, the number of leading zeros and the bits after its first one.

    An empty bucket takes the value of one that isn't, which it looks for in an order of its own. So short texts can be compared like long ones.
    """
    empty = np.iinfo(np.uint64).max
    least = np.full(n * count, empty, np.uint64)
    bucket = ((shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(least, owners * count + bucket, mix(shingles + MIX) >> np.uint64(1))
    known, least = least.reshape(n, count), least.reshape(n, count).copy()
    row, column = np.nonzero(least == empty)
    for attempt in range(64):
        donor = mix(column.astype(np.uint64) * MIX + np.uint64(attempt)) % np.uint64(count)
        found = known[row, donor.astype(np.int64)]
        least[row, column] = found
        row, column = row[found == empty], column[found == empty]
    filled = least != empty
    place = np.where(np.tile(filled, 2), np.arange(2 * count), 2 * count - 1)
    following = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :count] % count
    values = np.take_along_axis(least, following, axis=1) << np.uint64(1)
    zeros = (53 - np.frexp((values >> np.uint64(11)).astype(np.float64))[1]).astype(np.uint64)
    rest = values << np.minimum(zeros + np.uint64(1), np.uint64(63)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | rest).astype(np.uint16)


def band_keys(found: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for i in range(ROWS):
        keys = mix(keys * MIX + found.reshape(-1, BANDS, ROWS)[:, :, i].astype(np.uint64) + np.uint64(1))
    return keys.view(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of numbers as a value of bytes."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _map_texts(rows: DataFrame, measure: Callable, kind: str) -> DataFrame:
    """`rows` holds (id, text). `measure` makes columns from a group's ids, texts' owners and shingles, and number of texts."""
    names = [part.split()[0] for part in kind.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_groups(batch.column(1)):
                texts = pc.fill_null(batch.column(1).slice(start, length), "")
                yield pa.RecordBatch.from_arrays(measure(batch.column(0).slice(start, length), texts, length), names=names)

    return rows.mapInArrow(run, kind)


def near_duplicate_groups(documents: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row: texts are linked if their shingle sets' Jaccard similarity reaches `least_percent`.

    Words are in lower case (A to Z). Equal sets are one node from the start, so copies cost nothing more. Nodes that share a band of
    registers are candidates. First each is compared with two centres only: the node of its band that shares most bands with others, and
    the centre of the whole neighbourhood. That is the text that the others were made from, if there is one, so large groups are
    joined without listing their pairs. What is still apart is compared by its differences from the centre (see `_by_differences`) or, if it
    isn't like the centre, within its band. The last bits of registers, then whole registers rule out pairs
    that are clearly less similar; the rest are confirmed on whole sets.
    A component's id is its least key, and the row with that key is kept. Null and empty texts have no shingles and
    stay alone. Rows without a key take part, and have a null component if no row of it has a key. `folder` takes intermediate tables.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def table(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def signatures(ids: pa.Array, texts: pa.Array, n: int) -> list[pa.Array]:
        owners, shingles = shingle_sets(texts, shingle_words)
        found, counts = registers(owners, shingles, n), np.bincount(owners, minlength=n)
        names = pc.if_else(pa.array(counts > 0), _binary(set_names(owners, shingles, n)), pa.scalar(None, pa.binary()))
        lists = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel())) for x in (band_keys(found), last_bits(registers(owners, shingles, n, SKETCH_BITS)))]
        return [ids, pa.array(counts), names, *lists]

    signed = table(_map_texts(rows, signatures, "id long, n_shingles long, node binary, bands array<long>, bits array<long>"), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    bands = signed.where("node is not null").select(F.explode("bands").alias("band"), "node")
    several = bands.groupBy("band").agg(F.min(F.xxhash64("node")).alias("x"), F.max(F.xxhash64("node")).alias("y")).where("x < y").select("band")
    buckets = table(bands.join(several, "band").distinct(), "buckets")
    sizes = buckets.groupBy("band").count()
    company = buckets.join(sizes, "band").groupBy("node").agg(F.sum("count").alias("company"))
    bits = table(signed.join(company, "node").select("node", "bits", "company", "n_shingles").distinct(), "bits")
    sets = table(_whole_sets(rows, nodes.join(bits, "node", "left_semi"), shingle_words), "sets")

    placed = table(_centres(buckets, bits), "placed")
    around = placed.select("node", F.explode(F.array("own", "hub")).alias("centre")).where("node != centre").distinct()
    side = lambda name: bits.select(F.col("node").alias(name), F.struct("bits", "n_shingles").alias("a" if name == "node" else "b"))
    compared = table(around.join(side("node"), "node").join(side("centre"), "centre").select(
        "node", "centre", F.col("a.n_shingles").alias("n"), _different_bits().alias("differ"), _bits_agree(least_percent).alias("alike")), "compared")

    def joined(groups: DataFrame, links: DataFrame, name: str) -> DataFrame:
        """Groups after those that links(a, b) tie together are made one."""
        named = lambda node, group: groups.select(F.col("node").alias(node), F.col("group").alias(group))
        merged = table(links.join(named("a", "x"), "a").join(named("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), f"merged-{name}")
        if merged.isEmpty():
            return groups
        new = linked_components(merged).select(F.col("node").alias("group"), "component")
        return table(groups.join(new, "group", "left").select("node", F.coalesce("component", "group").alias("group")), f"groups-{name}")

    confirmed = lambda pairs: _confirmed(_similar(pairs, sets, least_percent), sets, least_percent)
    stars = compared.where("alike").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    groups = joined(bits.select("node", F.col("node").alias("group")), confirmed(stars), "centres")
    margin = (1 - least_percent / 100) / 2 + 0.1
    bits_apart = lambda similarity: SKETCH_BITS * (1 - similarity) / 2
    near = compared.where((F.col("differ") <= bits_apart(0.5 - margin)) | (F.col("n") * least_percent < 100 * LEAST_SHINGLES))
    far = placed.join(compared.where((F.col("differ") > bits_apart(0.5 + margin)) & (F.col("n") >= LEAST_SHINGLES)).withColumnRenamed("centre", "hub"), ["node", "hub"])
    hubs = placed.select(F.col("hub").alias("centre")).distinct()
    rest = _by_differences(near.join(hubs, "centre", "left_semi"), groups, bits, sets, least_percent).union(_within_bands(far.select("band", "node"), groups, bits, least_percent))
    groups = joined(groups, confirmed(table(rest.distinct(), "rest")), "rest")
    least = groups.join(nodes, "node").groupBy("group").agg(F.min("id").alias("least"))
    grouped = nodes.join(groups, "node", "left").join(least, "group", "left").select("node", F.coalesce("least", "id").alias("least"))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("least"))
    return signed.select("id", "n_shingles", "node").join(grouped, "node", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def last_bits(found: np.ndarray) -> np.ndarray:
    """The last bit of each register, 64 to a number."""
    return np.packbits((found & 1).astype(np.uint8), axis=1).view(np.int64)


def _different_bits() -> Column:
    """How many of the last bits of a's and b's registers differ."""
    return sum((F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _bits_agree(least_percent: int) -> Column:
    """Whether the last bits of two nodes' registers differ no more than similar sets' do, 4.5 standard errors allowed.

    Bits of different registers are equal by chance half of the time. Small sets have too few values to tell.
    """
    differ = (1 - least_percent / 100) / 2
    most = SKETCH_BITS * (differ + 4.5 * (differ * (1 - differ) / SKETCH_BITS) ** 0.5)
    return (F.least("a.n_shingles", "b.n_shingles") < LEAST_SHINGLES) | (_different_bits() <= most)


def _centres(buckets: DataFrame, bits: DataFrame) -> DataFrame:
    """(band, node, own, hub): `own` is the band's node with most company, `hub` the one with most company in any band that shares a node with this one."""
    ranked = buckets.join(bits.select("node", F.struct("company", "node").alias("rank")), "node")
    own = ranked.groupBy("band").agg(F.max("rank").alias("own"))
    reach = buckets.join(own, "band").groupBy("node").agg(F.max("own").alias("reach"))
    hubs = buckets.join(reach, "node").groupBy("band").agg(F.max("reach").alias("hub"))
    return buckets.join(own.join(hubs, "band"), "band").select("band", "node", F.col("own.node").alias("own"), F.col("hub.node").alias("hub"))


def _within_bands(placed: DataFrame, groups: DataFrame, bits: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a band, are in different groups and may be similar."""
    rows = placed.join(bits, "node").join(groups, "node").select("band", F.struct("node", "group", "bits", "n_shingles").alias("a"))
    pairs = rows.join(rows.select("band", F.col("a").alias("b")), "band").where((F.col("a.group") < F.col("b.group")) & _bits_agree(least_percent))
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))


def _by_differences(near: DataFrame, groups: DataFrame, bits: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of nodes around the same centre that are in different groups and may be similar. `near` holds (node, centre).

    Call the shingles that only one of a node and its centre has the node's differences. Two sets x and y of n shingles and d differences are similar
    if they share at least (excess(x) + excess(y)) / (2 * (100 + p)) differences, where excess = (100 + p) * d - (100 - p) * n and p is
    the wanted percentage. Of two nodes in different groups, at least one isn't similar to the centre, and then the other shares over half
    of its differences with it. So in any fixed order, one of the first half must be shared. Shingles that the centre lacks come first, for few nodes
    share them. The first shared one also tells how many more there can be, which rules out nearly all other pairs.
    """
    plus, minus = 100 + least_percent, 100 - least_percent
    named = lambda node, group: groups.select(F.col("node").alias(node), F.col("group").alias(group))
    placed = near.select("node", "centre").join(named("node", "group"), "node").join(named("centre", "inner"), "centre").join(bits.select("node", "bits", "n_shingles"), "node")
    open_centres = placed.where("group != inner").select("centre").distinct()
    whole = lambda name, shingles: sets.select(F.col("node").alias(name), F.col("shingles").alias(shingles))
    measured = placed.join(open_centres, "centre", "left_semi").join(whole("node", "own"), "node").join(whole("centre", "common"), "centre").select(
        "centre", "node", "group", F.expr("group != inner").alias("outside"), "bits", "n_shingles", (minus * F.size("common")).alias("slack"),
        F.concat(F.array_sort(F.array_except("own", "common")), F.array_sort(F.array_except("common", "own"))).alias("differences"),
    ).withColumn("d", F.size("differences")).withColumn("excess", plus * F.col("d") - minus * F.col("n_shingles"))

    def first(rows: DataFrame, least_shared: Column, name: str) -> DataFrame:
        """The differences of which one must be shared, if at least `least_shared` are."""
        count = F.col("d") - F.greatest(F.lit(1), F.ceil(least_shared / (2 * plus))).cast("int") + 1
        listed = rows.where(count > 0).select("centre", "node", "group", "bits", "n_shingles", "excess", "d", F.posexplode(F.slice("differences", F.lit(1), count)).alias("place", "shingle"))
        return listed.select("centre", "shingle", F.struct("node", "group", "bits", "n_shingles", "excess", (F.col("d") - F.col("place")).alias("left")).alias(name))

    apart = first(measured.where("outside and excess > slack"), F.col("excess") - F.col("slack"), "a")
    others = first(measured, F.col("excess") + F.col("slack") + 1, "b")
    pairs = apart.join(others, ["centre", "shingle"]).where(
        (F.col("a.group") != F.col("b.group")) & (2 * plus * F.least("a.left", "b.left") >= F.col("a.excess") + F.col("b.excess")) & _bits_agree(least_percent)
    ).select("a.node", F.col("b.node").alias("other"))
    missed = measured.where("outside and excess <= slack").select("node", F.col("centre").alias("other"))
    return pairs.union(missed).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))


def _similar(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Leave out pairs whose registers put them five standard errors below the wanted similarity."""
    wanted = least_percent / 100
    least = wanted - 5 * (wanted * (1 - wanted) / REGISTERS) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in batch.columns[2:4])
            estimate = ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)
            small = np.asarray(batch.column(4)) < LEAST_SHINGLES
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(small | (estimate >= least)))

    side = lambda name: sets.select(F.col("node").alias(name), F.col("registers").alias(f"of_{name}"), F.size("shingles").alias(f"n_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b", F.least("n_a", "n_b")).mapInArrow(compare, "a binary, b binary")


def _whole_sets(rows: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, registers, shingles) for the nodes of `wanted`, from the texts of their least ids."""

    def spell(ids: pa.Array, texts: pa.Array, n: int) -> list[pa.Array]:
        owners, shingles = shingle_sets(texts, shingle_words)
        starts = np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)
        return [_binary(set_names(owners, shingles, n)), _binary(registers(owners, shingles, n)), pa.ListArray.from_arrays(starts, pa.array(shingles.view(np.int64)))]

    ids = wanted.select(F.col("id").alias("wanted")).distinct()
    some = rows.join(ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    return _map_texts(some, spell, "node binary, registers binary, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= least_percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b").distinct()
