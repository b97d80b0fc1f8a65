"""Near-duplicate texts by a multi-index Hamming join of MinHash signatures.

A text is the set of its word shingles.  Its signature keeps 16 bits of each of 64 minima.  The
first 40 slots form 8 chunks of 5.  Two signatures that differ in at most 15 of these slots
have a chunk with at most one difference, so each chunk is filed under the five keys that
leave out one of its slots: every such pair meets under some key.  Pairs that meet are
confirmed on their full shingle sets.

Texts with equal sets are one node of the graph.  Of the texts that meet under a key, each is
first compared with the most central one.  Texts that are then still in different components
are compared block by block within tasks, which pass on only the links that join components.
So neither a group of many copies nor one of many texts that just miss the threshold makes
rows for its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.graph import components
from tessera.llm.key_filter import drop_keys, split_by_keys
from tessera.llm.staging import staged
from tessera.llm.words import hashed_texts, mix, text_bytes
from tessera.sources.tables import read_table

SLOTS = 64
CHUNKS = 8
CHUNK_SLOTS = 5
# One bit of each slot, as a quick test: texts with 80% in common differ in 6.4 of the 64 bits
# on average, and in more than 20 once in ten million pairs; unrelated texts differ in 32.
MAX_SKETCH_DISTANCE = 20
# Rows of a block that are compared with all its rows at a time, which bounds the memory.
STRIP = 256

# Stands for the id of a row without one, behind all others.
NO_ID = (1 << 63) - 1

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(1, 1 << 63, SLOTS, np.uint64)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    count = len(words) - length + 1
    value = np.full(count, length, np.uint64)
    for shift in range(length):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + words[shift : shift + count])
    return np.unique(value)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value under each of ``SLOTS`` hash functions."""
    least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(least, (part[:, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return mix(least) & np.uint64(0xFFFF)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature: every chunk with each one of its slots left out."""
    used = signatures[:, : CHUNKS * CHUNK_SLOTS]
    slots = np.arange(used.shape[1], dtype=np.uint64)
    hashed = mix((slots << np.uint64(16) | used) + np.uint64(1))
    chunks = hashed.reshape(-1, CHUNKS, CHUNK_SLOTS)
    rest = chunks.sum(2, keepdims=True, dtype=np.uint64) - chunks
    return mix(rest.reshape(used.shape) ^ (slots + np.uint64(1)))


def _shingled(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    for counts, hashes in hashed_texts(text_bytes(texts)):
        ends = np.cumsum(counts)
        for end, count in zip(ends, counts, strict=True):
            yield shingle_set(hashes[end - count : end], length)


FEATURES = "row_key long, doc_id long, n_shingles long, fingerprint binary, sketch long, keys array<long>"


def _features(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                sizes, prints, signs = [], [], []
                for shingles in _shingled(part.column("text"), length):
                    sizes.append(len(shingles))
                    prints.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                    signs.append(signature(shingles))
                signs = np.array(signs)
                bits = (signs & np.uint64(1)) << np.arange(SLOTS, dtype=np.uint64)
                keys = index_keys(signs)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row_key"),
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints, pa.binary()),
                        pa.array(bits.sum(1, dtype=np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(
                            np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1],
                            keys.ravel().view(np.int64),
                        ),
                    ],
                    names=["row_key", "doc_id", "n_shingles", "fingerprint", "sketch", "keys"],
                )

    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                sets = [s.tobytes() for s in _shingled(part.column("text"), length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"]
                )

    return run


@F.arrow_udf(T.LongType())
def common_shingles(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of hashes that two sorted sets share."""
    counts = []
    for one, two in zip(a, b, strict=True):
        x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
        both = np.sort(np.concatenate([x, y]), kind="stable")
        counts.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pa.array(counts, pa.int64())


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two texts can reach the similarity, by set sizes and sketches."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    near = F.bit_count(F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch")))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (near <= MAX_SKETCH_DISTANCE)


def _shingle_sets(documents: DataFrame, nodes: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``node`` and ``shingles``, the full shingle set, of each ``node`` in ``wanted``."""
    keys = staged(nodes.join(wanted.distinct(), "node").select("node", "row_key"), "near-dedup")
    possible, _ = split_by_keys(documents, keys.select("row_key"))
    texts = possible.join(keys, "row_key").select("node", "text")
    sets = texts.mapInArrow(_sets(length), "node long, shingles binary")
    return staged(sets, "near-dedup")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of nodes whose full shingle sets are similar enough."""
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .withColumn("common", common_shingles("x", "y"))
    )
    union = (F.length("x") + F.length("y")) / 8 - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b")


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each combination of ``keys``, from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy() for key in keys]
        new = np.zeros(batch.num_rows, bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        if held:
            last = held[-1]
            new[0] = any(last.column(k)[-1] != batch.column(k)[0] for k in keys)
        bounds = [0, *np.flatnonzero(new[1:]) + 1, batch.num_rows]
        for begin, end in zip(bounds, bounds[1:], strict=False):
            if held and new[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _open_pairs(block: pa.Table, percent: int) -> np.ndarray:
    """Which texts of a block are in different components and may reach the similarity."""
    part, sketch, size, side = (
        block.column(name).to_numpy() for name in ("component", "sketch", "n_shingles", "block")
    )
    bits = sketch.view(np.uint64)
    pairs = np.empty((len(bits), len(bits)), bool)
    for at in range(0, len(bits), STRIP):
        own = slice(at, at + STRIP)
        near = np.bitwise_count(bits[own, None] ^ bits) <= MAX_SKETCH_DISTANCE
        near &= part[own, None] != part
        near &= 100 * np.minimum.outer(size[own], size) >= percent * np.maximum.outer(size[own], size)
        if (side != side[0]).any():
            near &= side[own, None] != side
        pairs[own] = near
    return pairs


def _may_link(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows = 0
        for block in _runs(batches, BLOCK):
            if block.num_rows > 1 and (found := _open_pairs(block, percent).any(1)).any():
                held.append(block.filter(pa.array(found)))
                rows += held[-1].num_rows
            if rows > 10_000:
                yield from pa.concat_tables(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches()

    return run


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.cumsum(copies > 1) - 1
    shared = copies[column] > 1
    row, column = row[shared], place[column[shared]]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, 1024):
        inside = (column >= begin) & (column < begin + 1024)
        part = np.zeros((len(sets), 1024), np.float32)
        part[row[inside], column[inside] - begin] = 1
        counts += part @ part.T
    return counts


def joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``size`` rows reaches over the edges (a, b)."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _block_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, BLOCK):
            sizes = block.column("n_shingles").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
            common = _common_counts(sets)
            a, b = np.nonzero(_open_pairs(block, percent))
            alike = 100 * common[a, b] >= percent * (sizes[a] + sizes[b] - common[a, b])
            a, b = a[alike], b[alike]
            ids = block.column("node").to_numpy()
            label = joined(len(ids), a, b)
            far = np.flatnonzero(label != np.arange(len(ids)))
            if len(far):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[label[far]]), pa.array(ids[far])], names=["a", "b"]
                )

    return run


BLOCK = ["r", "i", "j"]
BLOCK_TEXTS = 1_000
MEMBERS = "r long, i int, j int, node long, component long, n_shingles long, sketch long, block int"


def _blocks(met: DataFrame, found: DataFrame) -> DataFrame:
    """The texts that met the same central text, in pairs of blocks, where a link may be missing.

    Every text has been compared with the central one, so groups whose other texts are all in
    one component are done.  A text occurs once for each block of its group.
    """
    members = (
        met.where("t.node <> r.node")
        .select(F.col("r.node").alias("r"), "t.*")
        .distinct()
        .join(found, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = (
        members.groupBy("r")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"),
        )
        .where("low <> high")
        .select("r", "blocks")
    )
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    return (
        members.join(groups, "r")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other").cast("int"))
        .withColumn("j", F.greatest("block", "other").cast("int"))
        .select("r", "i", "j", "node", "component", "n_shingles", "sketch", "block")
    )


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    Also ``row_key``, a hash of the row's id and text, and ``stays``, the key of the one row
    that stands for its group even where ids are missing or repeated.

    Texts are linked when their sets of ``length``-word shingles have at least ``percent`` %
    of their union in common.  ``component_id`` is the smallest ``doc_id`` that links reach,
    and that document is kept.  A null text, or one without words, is linked with nothing.  A
    row without an id never names a component, unless no row there has one; then the id is
    null and all are kept.  ``documents`` needs ``doc_id`` and ``text``; rows may repeat.
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key")
    )
    rows = staged(documents.mapInArrow(_features(length), FEATURES), "near-dedup")
    worded = rows.where("n_shingles > 0")
    nodes = staged(
        worded.groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min_by(
                F.struct("row_key", "n_shingles", "sketch", "keys"),
                F.struct(F.coalesce("doc_id", F.lit(NO_ID)), "row_key"),
            ).alias("f"),
        )
        .select("fingerprint", "first_id", "f.*")
        .withColumn("node", F.monotonically_increasing_id()),
        "near-dedup",
    )
    filed = nodes.select(F.explode("keys").alias("key"), F.struct("node", "n_shingles", "sketch").alias("t"))
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(filed.join(shared, "key"), "near-dedup")
    # The original of many near copies shares more keys with them than they do with each other.
    ties = shared.groupBy(F.col("t.node").alias("_node")).agg(F.sum("n").alias("weight"))
    ranked = shared.join(ties, F.col("t.node") == F.col("_node")).select("key", "t", "weight")
    central = ranked.groupBy("key").agg(F.max(F.struct("weight", "t")).alias("r"))
    met = staged(
        shared.join(central, "key").select("key", "t", F.col("r.t").alias("r")), "near-dedup"
    )
    pairs = met.where((F.col("t.node") != F.col("r.node")) & _alike("t", "r", percent)).select(
        F.least("r.node", "t.node").alias("a"), F.greatest("r.node", "t.node").alias("b")
    )
    pairs = staged(pairs.distinct(), "near-dedup")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    links = staged(
        _confirmed(pairs, _shingle_sets(documents, nodes, ends, length), percent), "near-dedup"
    )
    found = components(links)

    blocks = _blocks(met, found).repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    blocks = staged(blocks.mapInArrow(_may_link(percent), MEMBERS), "near-dedup")
    if not blocks.isEmpty():
        sets = _shingle_sets(documents, nodes, blocks.select("node"), length)
        more = (
            blocks.join(sets, "node")
            .repartition(*BLOCK)
            .sortWithinPartitions(*BLOCK)
            .mapInArrow(_block_links(percent), "a long, b long")
        )
        found = components(links.union(more))

    named = nodes.join(found, "node", "left").select(
        "fingerprint", "first_id", "row_key", F.coalesce("component", "node").alias("component")
    )
    ids = named.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        F.min_by("row_key", F.struct(F.coalesce("first_id", F.lit(NO_ID)), "row_key")).alias("stays"),
    )
    classes = named.join(ids, "component").select("fingerprint", "component_id", "stays")
    linked = rows.join(classes, "fingerprint", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return linked.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
        F.coalesce("stays", "row_key").alias("stays"),
    )


def drop_near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that with the smallest id.

    Rows whose id and text are both equal count as one row and stay together.  Further columns
    pass through, whatever their names; an empty table gives an empty one.
    """
    found = near_duplicates(documents, length, percent)
    dropped = staged(found.where("row_key <> stays").select("row_key"), "near-dedup").distinct()
    keyed = documents.select(
        F.struct("*").alias("document"),
        F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"),
    )
    return drop_keys(keyed, dropped).select("document.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents, on two-word shingles with 80% in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), length=2)
