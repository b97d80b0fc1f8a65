"""Document-collection operations on nested DataFrames: find, find-one, updates and inserts.

A collection is a DataFrame with an ``_id`` column and nested struct fields.  Filters are
``Column`` predicates; updates return the new version of the whole collection instead
of changing data in place, so the input version stays readable.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.ordering import global_positions, top_k
from tessera.session import scalar

log = logging.getLogger(__name__)


def _path(path: str) -> Column:
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c[p]
    return c


def find(
    coll: DataFrame,
    where: Column,
    projection: Sequence[str],
    sort: Sequence[tuple[str, bool]] = (("_id", True),),
    limit: int = 0,
    out: str = "rank",
) -> DataFrame:
    """Matching documents sorted on several keys (nulls last), projected to the leaf
    names of ``projection``, with their 1-based position ``out``; ``limit`` 0 keeps all."""
    keys = {f"_k{i}": _path(p) for i, (p, _) in enumerate(sort)}
    matched = coll.filter(where).select(*[_path(p).alias(p.split(".")[-1]) for p in projection], *[v.alias(k) for k, v in keys.items()])
    key_order = [(F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_last()) for k, (_, asc) in zip(keys, sort)]
    ranked = top_k(matched, key_order, limit, out) if limit > 0 else global_positions(matched, key_order, out)
    return ranked.drop(*keys)


def find_one(coll: DataFrame, where: Column) -> DataFrame:
    """The matching document with the lowest ``_id``, whole; no row when nothing matches."""
    return coll.filter(where).orderBy(F.col("_id").asc()).limit(1)


def _has_path(schema: StructType, path: str) -> bool:
    node = schema
    for part in path.split("."):
        if not isinstance(node, StructType) or part not in node.fieldNames():
            return False
        node = node[part].dataType
    return True


def _apply_update(coll: DataFrame, hit: Column, set_fields: Mapping[str, Column], unset: Sequence[str]) -> DataFrame:
    """Rewrites documents where ``hit`` holds; ``hit`` is fixed before any field changes."""
    out = coll.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    is_hit = F.col("_hit")
    edits = [(path, value) for path, value in set_fields.items()] + [(path, None) for path in unset]
    for path, value in edits:
        top, _, rest = path.partition(".")
        old = _path(path) if _has_path(out.schema, path) else None
        if value is None:
            new = F.when(~is_hit, old) if old is not None else None
        else:
            new = F.when(is_hit, value).otherwise(old) if old is not None else F.when(is_hit, value)
        if new is None:
            continue
        out = out.withColumn(top, F.col(top).withField(rest, new) if rest else new)
    return out.drop("_hit")


def update_many(coll: DataFrame, where: Column, set_fields: Mapping[str, Column], unset: Sequence[str] = ()) -> DataFrame:
    """Sets and unsets fields on every matching document; unset means null.

    New nested fields appear (null) on every document so the collection keeps one schema.
    Applying the same update twice gives the same collection.
    """
    return _apply_update(coll, where, set_fields, unset)


def update_one(coll: DataFrame, where: Column, set_fields: Mapping[str, Column], unset: Sequence[str] = ()) -> DataFrame:
    """Like ``update_many`` on the matching document with the lowest ``_id`` only."""
    first = scalar(coll.filter(where), F.min("_id"))
    if first is None:
        return coll
    return _apply_update(coll, F.col("_id") == F.lit(first), set_fields, unset)


def conform_struct(value: Column, target: StructType, source: StructType) -> Column:
    """``value`` (of type ``source``) rebuilt as ``target``, missing fields null."""
    have = {f.name for f in source.fields}
    return F.struct(
        *[
            (value[f.name] if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )


def insert_many(coll: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Appends incoming documents whose ``_id`` is new; returns (collection, rejected).

    Documents with differing fields are conformed to the collection's schema (fields a
    document lacks are null).
    """
    rejected = incoming.join(coll.select("_id"), "_id", "left_semi")
    accepted = incoming.join(coll.select("_id"), "_id", "left_anti")
    cols = []
    for f in coll.schema.fields:
        if f.name not in accepted.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, StructType):
            cols.append(conform_struct(F.col(f.name), f.dataType, accepted.schema[f.name].dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return coll.unionByName(accepted.select(*cols)), rejected
