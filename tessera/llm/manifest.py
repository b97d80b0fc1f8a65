"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of a group are the leaves of a tree in which every three neighbours have a parent, and
the roots of the groups are the leaves of one more tree.  A tree is built by tasks that each
take an aligned block of leaves and append every node to a log as soon as it is complete, so in
postorder.  The roots of the blocks are the leaves of the next round, until one block is left.

Where a node stands in its log follows from the sizes of the subtrees before it.  A proof reads
the siblings on the way to the root from these places, without a walk through the tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.staging import staged
from tessera.operators.ordering import global_positions

RUN = 3
# Levels of a full block above its leaves.
LEVELS = 7
BLOCK = RUN**LEVELS
# Stands for the proven node itself in a step of its proof.
OWN = "."


def record_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value with its length in bytes, or ``-`` for null."""

    def part(name: str | Column) -> Column:
        value = (F.col(name) if isinstance(name, str) else name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def height(leaves: int, size: int) -> int:
    """Levels above the leaves of a block with ``leaves`` of the ``size`` leaves of its tree."""
    if size > BLOCK:
        return LEVELS
    return next(level for level in range(LEVELS + 1) if RUN**level >= leaves)


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == RUN and level < levels:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        add(digest(children), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def address(level: int, index: int, leaves: int) -> int:
    """The place in its log of node ``index`` of ``level``, in a block of ``leaves`` leaves."""
    first = index * RUN**level
    below = min(RUN**level, leaves - first)
    before = sum(first // RUN**k for k in range(LEVELS + 1))
    return before + sum(-(-below // RUN**k) for k in range(level + 1)) - 1


def proof_steps(log: Sequence[str], leaves: int, levels: int) -> list[list[str]]:
    """For each level below the root, the step of each node: its run, with ``OWN`` in its place."""
    steps = []
    for level in range(levels):
        count = -(-leaves // RUN**level)
        nodes = [log[address(level, index, leaves)] for index in range(count)]
        steps.append([])
        for start in range(0, count, RUN):
            run = nodes[start : start + RUN]
            for own in range(len(run)):
                steps[-1].append("".join([*run[:own], OWN, *run[own + 1 :]]))
    return steps


@F.arrow_udf(T.ArrayType(T.StringType()))
def _log(leaves: pa.Array, size: pa.Array) -> pa.Array:
    logs = []
    for row, total in zip(leaves, size.to_pylist(), strict=True):
        nodes = row.values.to_pylist()
        logs.append(append_log(nodes, height(len(nodes), total)))
    return pa.array(logs, pa.list_(pa.string()))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of each round, stored, from those of the leaves to one block for each tree.

    ``nodes`` has ``tree``, ``place`` (from 0), ``node`` (its digest), ``size`` (leaves of the
    tree) and ``item``, which stays with its leaf.
    """
    rounds = []
    while True:
        blocks = (
            nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(
                F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("leaves"),
                F.max("size").alias("size"),
            )
            .withColumn("log", _log("leaves.node", "size"))
        )
        rounds.append(staged(blocks, "manifest"))
        if rounds[-1].where(F.col("size") > BLOCK).isEmpty():
            return rounds
        nodes = rounds[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.element_at("log", -1).alias("node"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.lit(None).cast("int").alias("item"),
        )


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            leaves = batch.column("leaves")[row].values
            count = len(leaves)
            levels = height(count, batch.column("size")[row].as_py())
            steps = proof_steps(batch.column("log")[row].as_py(), count, levels)
            above = batch.column("above")[row].as_py()
            proofs = [
                [*(steps[level][leaf // RUN**level] for level in range(levels)), *above]
                for leaf in range(count)
            ]
            same = {
                name: pa.repeat(batch.column(name)[row], count) for name in ("tree", "group_root")
            }
            place, node, item = leaves.flatten()
            yield pa.RecordBatch.from_pydict(
                {
                    "tree": same["tree"],
                    "place": place,
                    "node": node,
                    "item": item,
                    "group_root": same["group_root"],
                    "proof": pa.array(proofs, pa.list_(pa.string())),
                }
            )


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``node``, ``item``, ``group_root`` and ``proof`` of every leaf.

    ``above`` has the steps that follow the root of each tree.
    """
    for blocks in reversed(rounds):
        kind = blocks.schema["leaves"].dataType.elementType["item"].dataType.simpleString()
        above = blocks.join(above, ["tree", "block"]).mapInArrow(
            _prove,
            f"tree long, place long, node string, item {kind}, group_root string, proof array<string>",
        )
        found = above
        above = above.select("tree", F.col("place").alias("block"), "group_root", F.col("proof").alias("above"))
    return found


@dataclass
class Manifest:
    """The stored logs of a dataset's trees: those of its groups, and the one that joins them."""

    groups: list[DataFrame]
    top: list[DataFrame]

    @cached_property
    def root(self) -> str | None:
        """The digest of the whole dataset; None if it has no rows."""
        last = self.top[-1].select(F.element_at("log", -1)).first()
        return last[0] if last else None

    def proofs(self) -> DataFrame:
        """Every row's ``item``, its digest ``node``, the ``group_root`` and its ``proof``."""
        start = self.top[-1].select(
            "tree", "block", F.lit(None).cast("string").alias("group_root"), F.array().cast("array<string>").alias("above")
        )
        groups = _proofs(self.top, start).select(
            F.col("place").alias("tree"),
            F.lit(0).cast("long").alias("block"),
            F.col("node").alias("group_root"),
            F.col("proof").alias("above"),
        )
        return _proofs(self.groups, groups).select("item", "node", "group_root", "proof")


def build(rows: DataFrame, group: str, order: Sequence[str], node: str, item: Sequence[str]) -> Manifest:
    """The manifest of ``rows``, whose digests are in the column ``node``.

    Rows of equal ``group`` form a tree, in the order of the columns ``order``; ties follow the
    digest, so repeated rows are leaves of their own.  Groups follow each other in the order of
    their UTF-8 bytes.  Null comes first in both.  The columns ``item`` stay with the proofs.
    A table without rows has no root and no proofs.
    """
    leaves = staged(
        rows.select(
            F.col(group).alias("group"),
            F.struct(*[F.col(name) for name in order]).alias("sorted"),
            F.col(node).alias("node"),
            F.struct(*[F.col(name) for name in item]).alias("item"),
        ),
        "manifest",
    )
    numbered = staged(
        global_positions(leaves, [F.col(name).asc_nulls_first() for name in ("group", "sorted", "node")], "n")
        .select("group", "node", "item", "n"),
        "manifest",
    )
    groups = numbered.groupBy("group").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = staged(global_positions(staged(groups, "manifest"), [F.col("first")], "tree"), "manifest")
    named = groups.select(
        F.col("group").alias("_group"), "first", "size", (F.col("tree") - 1).alias("tree")
    )
    nodes = numbered.join(named, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("n") - F.col("first")).alias("place"), "node", "size", "item"
    )
    trees = _rounds(nodes)
    roots = trees[-1].select(
        F.lit(0).cast("long").alias("tree"),
        F.col("tree").alias("place"),
        F.element_at("log", -1).alias("node"),
        F.lit(groups.count()).cast("long").alias("size"),
        F.lit(None).cast("int").alias("item"),
    )
    return Manifest(trees, _rounds(roots))


def folded_root(node: Column, proof: Column) -> Column:
    """The root that a row's digest leads to by its proof."""
    return F.aggregate(proof, node, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def siblings_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf to the root and left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)
