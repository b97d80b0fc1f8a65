"""Enforcing keys, parents and text lengths on load, where Spark tables only declare columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOO_LONG, MISSING_PARENT, DUPLICATE_KEY = "too_long", "missing_parent", "duplicate_key"
REASONS = (TOO_LONG, MISSING_PARENT, DUPLICATE_KEY)


@dataclass(frozen=True)
class Rules:
    """What the rows of a table must meet.

    ``lengths`` gives the most characters of text columns, and ``parents`` the table whose key
    each column refers to.  Of rows that share a ``key`` the first by ``prefer`` stays.
    """

    key: Sequence[str]
    lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    prefer: Sequence[str] = ()


def _nulls_last(columns: Sequence[str]) -> Column:
    return F.struct(*[part for name in columns for part in (F.col(name).isNull(), F.col(name))])


def check_rows(rows: DataFrame, rules: Rules, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct rows with ``reason`` and ``copies``; rows that meet the rules have no reason.

    A row gets the first reason that applies: a text that is too long, a parent that is not in
    ``parents`` (the loaded tables by name), or a key that another row already has.  Nulls pass
    the first two.  Copies are counted before anything else, and keys are compared by partial
    minimums, so neither a row nor a key that fills much of the table lands in one task.
    """
    names = rows.columns
    found = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))
    too_long = [F.length(name) > limit for name, limit in rules.lengths.items()]
    reason = F.when(reduce(or_, too_long, F.lit(False)), TOO_LONG)
    for n, (column, table) in enumerate(rules.parents.items()):
        keys = parents[table].select(F.col(parents[table].columns[0]).alias(f"_parent{n}"))
        found = found.join(keys, F.col(column) == F.col(f"_parent{n}"), "left")
        reason = reason.when(F.col(column).isNotNull() & F.col(f"_parent{n}").isNull(), MISSING_PARENT)
    found = found.select(*names, "copies", reason.alias("reason"))
    order = _nulls_last([*rules.prefer, *(name for name in names if name not in rules.prefer)])
    first = found.where("reason IS NULL").groupBy(*rules.key).agg(F.min(order).alias("_first"))
    first = first.select(*[F.col(name).alias(f"_key_{name}") for name in rules.key], "_first")
    same_key = [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in rules.key]
    marked = found.join(first, same_key, "left")
    stays = F.col("reason").isNull() & (order == F.col("_first"))
    # The row that stays is one of its copies; the others are duplicates.
    outcomes = F.array(
        F.struct(F.when(stays, 1).otherwise(0).cast("long").alias("copies"), F.lit(None).cast("string").alias("reason")),
        F.struct(
            (F.col("copies") - F.when(stays, 1).otherwise(0)).alias("copies"),
            F.coalesce("reason", F.lit(DUPLICATE_KEY)).alias("reason"),
        ),
    )
    return marked.withColumn("_outcome", F.explode(outcomes)).where("_outcome.copies > 0").select(*names, "_outcome.*")
