"""Near-duplicate vectors by exact comparison within overlapping shards.

The vectors of a label are clustered around random pivots into overlapping shards, for as long
as that saves comparisons.  Within a shard every two vectors are compared in double precision,
in pairs of bounded blocks, so a tight cluster of any size is spread over many tasks.  A sample
of vectors is compared with all others to audit the recall.  While that finds links between
vectors without a common shard, the shards are made anew with a wider overlap, at last so wide
that no link can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.graph import components
from tessera.llm.near_dedup import joined
from tessera.llm.staging import staged
from tessera.sources.tables import read_table

MIN_COSINE = 0.98
# Shards with more vectors than this are split, or else compared in blocks of about this many.
SHARD_VECTORS = 2_000
MAX_PIVOTS = 32
# A shard is split if that leaves at most this share of its comparisons.
WORTHWHILE = 0.75
# A vector joins every pivot whose cosine is at most this much below that of its nearest.
OVERLAP = 0.06
# Rows compared with a block at a time.
ROWS = 256
AUDITED = 200


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_pivots(overlap: float) -> Callable[..., Column]:
    """A function of vectors, their shards and the shards' pivots.

    It gives the indexes of the pivots that each vector joins.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def run(vectors: pa.Array, shards: pa.Array, pivots: pa.Array) -> pa.Array:
        found = [[0]] * len(vectors)
        shard = shards.to_numpy()
        for one in np.unique(shard):
            rows = np.flatnonzero(shard == one)
            own = pivots[int(rows[0])]
            if own.is_valid:
                cosines = _unit(matrix(vectors.take(pa.array(rows)))) @ _unit(matrix(own.values)).T
                for row, near in zip(rows, cosines >= cosines.max(1, keepdims=True) - overlap, strict=True):
                    found[row] = np.flatnonzero(near).tolist()
        return pa.array(found, pa.list_(pa.int32()))

    return run


def _comparisons(size: str) -> Column:
    """What a shard of ``size`` vectors costs: each meets all blocks of the shard."""
    return F.col(size) * F.ceil(F.col(size) / SHARD_VECTORS)


def overlapping_shards(nodes: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """``node`` and ``shard`` for each shard that a vector belongs to.

    ``nodes`` has ``node``, ``vector`` and ``space``; only vectors of a space share shards.  A
    large shard stays whole if its parts would overlap too much to save comparisons.
    """
    members = nodes.select("node", "vector", F.xxhash64("space").alias("shard"))
    done = []
    for split in count():
        sizes = staged(members.groupBy("shard").agg(F.count(F.lit(1)).alias("n")), "vector-dedup")
        large = sizes.where(F.col("n") > SHARD_VECTORS)
        if large.isEmpty():
            break
        done.append(members.join(large, "shard", "left_anti").select("node", "shard"))
        members = members.join(large, "shard")
        wanted = F.least(F.lit(MAX_PIVOTS), F.ceil(4 * F.col("n") / SHARD_VECTORS))
        draw = F.pmod(F.xxhash64(F.lit(split), "node"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        pivots = staged(
            members.where(draw * F.col("n") < wanted)
            .groupBy("shard")
            .agg(F.slice(F.collect_list("vector"), 1, 2 * MAX_PIVOTS).alias("pivots")),
            "vector-dedup",
        )
        near = near_pivots(overlap)("vector", "shard", "pivots").alias("near")
        members = staged(
            members.join(pivots, "shard", "left").select("node", "vector", "shard", "n", near),
            "vector-dedup",
        )
        parts = members.select("shard", "n", F.explode("near").alias("p")).groupBy("shard", "n", "p")
        tight = staged(
            parts.agg(F.count(F.lit(1)).alias("part"))
            .groupBy("shard", "n")
            .agg(F.sum(_comparisons("part")).alias("left"))
            .where(F.col("left") > WORTHWHILE * _comparisons("n"))
            .select("shard"),
            "vector-dedup",
        )
        done.append(members.join(tight, "shard").select("node", "shard"))
        members = staged(
            members.join(tight, "shard", "left_anti")
            .select("node", "vector", "shard", F.explode("near").alias("p"))
            .select("node", "vector", F.xxhash64("shard", "p").alias("shard")),
            "vector-dedup",
        )
    found = members.select("node", "shard")
    for part in done:
        found = found.unionByName(part)
    return found


def _earlier(shards: pa.ListArray, shard: int) -> np.ndarray:
    """For each row, flags of the shards before ``shard`` that it belongs to."""
    flat = shards.flatten().to_numpy()
    row = np.repeat(np.arange(len(shards)), np.diff(shards.offsets.to_numpy()))
    names, column = np.unique(flat[flat < shard], return_inverse=True)
    flags = np.zeros((len(shards), len(names)), np.float32)
    flags[row[flat < shard], column] = 1
    return flags


def _link_rows(least: float):
    """Compares the vectors of two blocks of a shard, or those of one block with each other."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        left, right = (np.flatnonzero(block == table.column(side)[0].as_py()) for side in "ij")
        same = table.column("i")[0] == table.column("j")[0]
        # A pair that shares several shards counts in the first of them only.
        earlier = _earlier(table.column("shards").combine_chunks(), table.column("shard")[0].as_py())
        counts, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        vectors = _unit(matrix(table.column("vector").combine_chunks()))
        others, others_earlier = vectors[right].T, earlier[right].T
        for at in range(0, len(left), ROWS):
            rows = left[at : at + ROWS]
            similar = vectors[rows] @ others >= least
            if same:
                similar[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
            a, b = np.nonzero(similar)
            a, b = label[rows[a]], label[right[b]]
            label = joined(len(ids), a[a != b], b[a != b])[label]
            similar &= earlier[rows] @ others_earlier == 0
            counts[rows] += similar @ copies[right]
            if not same:
                counts[right] += copies[rows] @ similar
        return pa.table({"node": ids, "found": counts, "near": ids[label]})

    return run


def shard_links(nodes: DataFrame, shards: DataFrame, least: float) -> DataFrame:
    """``node``, ``found`` and ``near`` for each vector and pair of blocks that it is part of.

    ``found`` counts the similar vectors, and ``near`` is a vector that links lead to.
    """
    blocks = shards.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).alias("blocks"))
    homes = shards.groupBy("node").agg(F.collect_list("shard").alias("shards"))
    return (
        shards.join(blocks, "shard")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("node", "shard", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(nodes.select("node", "vector", "copies"), "node")
        .join(homes, "node")
        .groupBy("shard", "i", "j")
        .applyInArrow(_link_rows(least), "node long, found long, near long")
    )


def _true_links(queries: list, least: float):
    """Counts, for a few vectors, all the vectors of their space that are similar enough."""
    known: dict[str, tuple[list[int], np.ndarray]] = {}
    for space in {q["space"] for q in queries}:
        own = [q for q in queries if q["space"] == space]
        known[space] = [q["node"] for q in own], _unit(np.array([q["vector"] for q in own], float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column("space").to_pylist(), object)
            for space, (nodes, wanted) in known.items():
                rows = np.flatnonzero(spaces == space)
                if len(rows):
                    part = batch.take(pa.array(rows))
                    near = wanted @ _unit(matrix(part.column("vector"))).T >= least
                    total = near @ part.column("copies").to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes, pa.int64()), pa.array(total, pa.int64())],
                        names=["node", "links"],
                    )

    return run


def audit(nodes: DataFrame, found: DataFrame, least: float, sample: int = AUDITED) -> float:
    """The share of true links found, over about ``sample`` vectors compared with all others."""
    chance = F.pmod(F.xxhash64(F.lit(3), "node"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = nodes.where(chance * max(nodes.count(), 1) < sample).select("node", "space", "vector")
    queries = [row.asDict() for row in drawn.collect()]
    if not queries:
        return 1.0
    true = nodes.select("node", "space", "vector", "copies").mapInArrow(
        _true_links(queries, least), "node long, links long"
    )
    both = (
        true.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(found, "node")
        .agg(F.sum(F.col("links") - 1).alias("true"), F.sum("n_links").alias("found"))
        .first()
    )
    return both["found"] / both["true"] if both["true"] else 1.0


def near_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Only vectors with the same label
    and length are compared; they are linked when their cosine is at least ``least``.  A
    vector is linked with nothing if its label is null, or if it is null, empty, zero, or has
    a null or non-finite component.  Equal vectors are searched once and counted each.
    ``component_id`` is the smallest ``vec_id`` that links reach.
    """
    good = F.aggregate(
        "embedding",
        F.lit(True),
        lambda ok, x: ok & F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)),
    ) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(F.col("label").isNotNull() & good, F.col("embedding")).alias("vector"),
        F.concat_ws("/", F.size("embedding"), F.col("label").cast("string")).alias("space"),
    )
    nodes = staged(
        rows.where("vector IS NOT NULL")
        .groupBy("space", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-dedup",
    )
    # Similar vectors differ by at most half of this in their cosine with any pivot.
    overlap, widest = OVERLAP, 2 * (2 - 2 * least) ** 0.5
    while True:
        shards = staged(overlapping_shards(nodes, overlap).distinct(), "vector-dedup")
        found = staged(shard_links(nodes, shards, least), "vector-dedup")
        linked = staged(
            nodes.select("node", "copies")
            .join(found.groupBy("node").agg(F.sum("found").alias("found")), "node")
            .select("node", (F.col("found") + F.col("copies") - 1).alias("n_links")),
            "vector-dedup",
        )
        recall = audit(nodes, linked, least)
        if recall >= 1 or overlap >= widest:
            break
        overlap = min(2 * overlap, widest)
    classes = components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    named = (
        nodes.join(linked, "node")
        .join(classes, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "component").select("space", "vector", "n_links", "component_id")
    component_id = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(named, ["space", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings within their labels."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
