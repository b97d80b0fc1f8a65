"""Table loads: create-if-absent, append or replace, partition replacement, upserts, copies.

Tables are Parquet with an explicit location, registered in the session catalog, so a
job controls exactly where its data lives and reruns never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.session import checkpoint_base, scalar


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table_if_absent(
    spark: SparkSession, name: str, schema: StructType, location: str, partition_by: Sequence[str] = ()
) -> bool:
    """Creates an empty Parquet table unless it exists; returns whether it was created."""
    if table_exists(spark, name):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet{parts} LOCATION '{location}'"
    )
    return True


def write_table(df: DataFrame, name: str, location: str, mode: str, partition_by: Sequence[str] = ()) -> None:
    """Creates the table when absent, then appends (``mode='append'``) or replaces (``'overwrite'``)."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    spark = df.sparkSession
    create_table_if_absent(spark, name, df.schema, location, partition_by)
    ordered = df.select(*[F.col(c) for c in spark.table(name).columns])
    ordered.write.insertInto(_quote(name), overwrite=(mode == "overwrite"))


def replace_partition(df: DataFrame, name: str, location: str, partition_col: str, value: Column | str) -> None:
    """Replaces one partition of a table with ``df``'s rows, leaving every other partition.

    The partition is named statically, so a load with no rows still empties it.
    """
    spark = df.sparkSession
    create_table_if_absent(spark, name, df.schema, location, [partition_col])
    rest = [c for c in spark.table(name).columns if c != partition_col]
    view = f"_replace_{abs(hash((name, str(value)))) % 10**9}"
    df.select(*rest).createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION (`{partition_col}` = '{value}') "
        f"SELECT {', '.join(f'`{c}`' for c in rest)} FROM `{view}`"
    )
    spark.catalog.dropTempView(view)


# The partition of rows whose partition expression is null.
NO_PARTITION = "none"


def hash_bucket(key: Sequence[str], buckets: int) -> Column:
    """A partition expression for keys without a natural one, such as a date.

    Choose ``buckets`` from the size that the table will reach, so that one bucket fits a few
    tasks, and keep it for as long as the table lives.
    """
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets))


def upsert_by_key(
    updates: DataFrame,
    target: str,
    key: Sequence[str],
    partition: Column,
    combine: Callable[[DataFrame], DataFrame] | None = None,
    batch: tuple[str, int] | None = None,
    also: Sequence[str] = (),
) -> None:
    """Merges ``updates`` into the table kept in the folder ``target``.

    Without ``combine``, updates replace the stored rows with the same ``key``.  ``combine``
    takes the stored and new rows together and returns one row for each key, so that it can
    add up counts.  ``partition`` is an expression that depends only on the key; where it can
    change, use ``upsert_and_move``.

    Only the partitions that an update touches are read, and those that ``also`` names.  Their
    new content goes to a new version folder; a small manifest file, written last, makes it the
    live one.  A job that stops before that leaves the table as it was, and readers never see
    half an update.  With ``batch``, a stream's checkpoint and batch number, a batch that is
    already in the table is not merged again.  A table has one writer at a time.  Replaced
    versions stay on disk.
    """
    spark = updates.sparkSession
    number = _next_number(spark, target, batch)
    if number is None:
        return
    part = _part(partition)
    fresh = updates.withColumn("_part", part).checkpoint(eager=True)
    touched = {r["_part"] for r in fresh.select("_part").distinct().collect()} | set(also)
    rows = fresh.drop("_part")
    stored = _live_rows(spark, target, sorted(touched)) if number > 1 else None
    if stored is not None:
        if combine is None:
            replaced = fresh.select(*[F.col(k).alias(f"_new_{k}") for k in key])
            same_key = [stored[k].eqNullSafe(replaced[f"_new_{k}"]) for k in key]
            stored = stored.join(replaced, same_key, "left_anti")
        rows = stored.unionByName(rows)
    if combine is not None:
        rows = combine(rows)
    _write_version(rows.withColumn("_part", part), target, number, True, batch, touched)


def upsert_and_move(
    updates: DataFrame,
    target: str,
    key: Sequence[str],
    partition: Column,
    combine: Callable[[DataFrame], DataFrame],
    buckets: int,
    batch: tuple[str, int] | None = None,
) -> None:
    """Like ``upsert_by_key`` with ``combine``, for rows whose partition can change.

    An index, stored by ``buckets`` hashes of the key, names every partition in which a key has
    ever been.  These are merged with the updates, so a row leaves its old partition in the same
    version in which it appears in the new one.  The index is written first: a job that stops
    in between only leaves an entry that leads to no row.
    """
    spark = updates.sparkSession
    checkpoint_base(spark)
    places = updates.select(*key, _part(partition).alias("at")).distinct().checkpoint(eager=True)
    bucket = hash_bucket(key, buckets)
    index = f"{target}/index"
    earlier = []
    if _next_number(spark, index, None) > 1:
        wanted = [str(r[0]) for r in places.select(bucket).distinct().collect()]
        known = _live_rows(spark, index, wanted)
        if known is not None:
            same_key = [known[k].eqNullSafe(places[k]) for k in key]
            earlier = [r["at"] for r in known.join(places, same_key, "left_semi").select("at").distinct().collect()]
    append_partial(places, index, bucket, DataFrame.distinct, batch)
    upsert_by_key(updates, target, key, partition, combine, batch, earlier)


# A partition is merged once it has this many appended versions and as many appended rows as others.
MERGED_VERSIONS = 8


def append_partial(
    updates: DataFrame,
    target: str,
    partition: Column,
    combine: Callable[[DataFrame], DataFrame],
    batch: tuple[str, int] | None = None,
) -> None:
    """Adds rows that readers combine with those already in the table, such as partial counts.

    Nothing stored is read or rewritten, so a batch writes what it brings.  ``combine`` takes
    any rows of a partition and returns one for each key; ``read_combined`` applies it to all.
    A partition is merged into one version when its appended rows have grown as many as the
    rest, so that over time each row is rewritten only a few times.  Versions, ``batch`` and
    stops work as in ``upsert_by_key``.
    """
    spark = updates.sparkSession
    number = _next_number(spark, target, batch)
    if number is None:
        return
    _write_version(updates.withColumn("_part", _part(partition)), target, number, False, batch)
    since = _since_replaced(_manifest(spark, target))
    grown = since.groupBy("part").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(F.col("replaces"), 0).otherwise(F.col("rows"))).alias("appended"),
        F.sum("rows").alias("all"),
    )
    due = grown.where((F.col("versions") > MERGED_VERSIONS) & (2 * F.col("appended") >= F.col("all")))
    parts = [r["part"] for r in due.select("part").collect()]
    if parts:
        merged = combine(_live_rows(spark, target, parts)).withColumn("_part", _part(partition))
        _write_version(merged, target, number + 1, True, None, parts)


def read_combined(spark: SparkSession, target: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of a table kept by ``append_partial``, one for each key."""
    return combine(_live_rows(spark, target))


def replace_rows(rows: DataFrame, target: str, partition: Column) -> None:
    """Replaces all rows of the table in the folder ``target`` in one step.

    A job that stops at any point leaves either the earlier rows live or the new ones.
    """
    spark = rows.sparkSession
    number = _next_number(spark, target, None)
    earlier = [] if number == 1 else [r["part"] for r in _manifest(spark, target).select("part").distinct().collect()]
    _write_version(rows.withColumn("_part", _part(partition)), target, number, True, None, earlier)


def _part(partition: Column) -> Column:
    return F.coalesce(partition.cast("string"), F.lit(NO_PARTITION))


def _next_number(spark: SparkSession, target: str, batch: tuple[str, int] | None) -> int | None:
    """The number of the table's next version; None if it already has the stream's ``batch``."""
    checkpoint_base(spark)
    manifest = _manifest(spark, target)
    if manifest is None:
        return 1
    done = F.lit(False) if batch is None else (F.col("stream") == batch[0]) & (F.col("batch_id") >= batch[1])
    found = manifest.agg(F.max("number").alias("number"), F.bool_or(done).alias("done")).first()
    return None if found["done"] else found["number"] + 1


def _write_version(
    rows: DataFrame,
    target: str,
    number: int,
    replaces: bool,
    batch: tuple[str, int] | None,
    touched: Iterable[str] = (),
) -> None:
    """Writes ``rows`` (with ``_part``) as a new version and makes it live in their partitions.

    Partitions in ``touched`` that have no rows in the version are empty from then on.
    """
    version = uuid.uuid4().hex
    folder = f"{target}/data/_version={version}"
    rows.hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(folder)
    spark = rows.sparkSession
    schema = StructType([*rows.drop("_part").schema.fields, StructField("_part", StringType())])
    written = spark.read.schema(schema).parquet(folder).groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = dict.fromkeys(touched, 0) | {r["_part"]: r["n"] for r in written}
    _publish(spark, target, [(number, version, part, replaces, n, *(batch or (None, None))) for part, n in counts.items()])


def _publish(spark: SparkSession, target: str, entries: list[tuple]) -> None:
    """Makes a version the live one of its partitions, by adding one file."""
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{target}/manifest")


MANIFEST = "number long, version string, part string, replaces boolean, rows long, stream string, batch_id long"


def _manifest(spark: SparkSession, target: str) -> DataFrame | None:
    return read_if_present(spark, f"{target}/manifest", MANIFEST)


def _since_replaced(manifest: DataFrame) -> DataFrame:
    """The entries of each partition's live versions: the last that replaced it, and later ones."""
    last = manifest.groupBy("part").agg(F.max(F.when(F.col("replaces"), F.col("number"))).alias("_from"))
    return manifest.join(last, "part").where(F.col("number") >= F.coalesce("_from", F.lit(0))).drop("_from")


def _live_rows(spark: SparkSession, target: str, parts: Sequence[str] | None = None) -> DataFrame | None:
    """The live rows of ``parts`` (of all partitions if None), or None if they have none."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{target}/manifest")
    wanted = manifest if parts is None else manifest.where(F.col("part").isin(list(parts)))
    live = _since_replaced(wanted).where("rows > 0")
    live = live.groupBy("version").agg(F.collect_list("part").alias("parts")).collect()
    if not live:
        return None
    folders = [f"{target}/data/_version={r['version']}" for r in live]
    stored = spark.read.parquet(folders[0]).drop("_part").schema
    schema = StructType([*stored.fields, StructField("_version", StringType()), StructField("_part", StringType())])
    rows = spark.read.schema(schema).option("basePath", f"{target}/data").parquet(*folders)
    is_live = reduce(or_, [(F.col("_version") == r["version"]) & F.col("_part").isin(r["parts"]) for r in live])
    return rows.where(is_live).drop("_version", "_part")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none; any other failure to read is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a folder maintained by ``upsert_by_key``."""
    return _live_rows(spark, target)


def copy_table(spark: SparkSession, source: str, destination: str, location: str) -> DataFrame:
    """Copies ``source`` to an independent ``destination`` with the same schema and partitioning.

    An existing destination is replaced.  The copy owns its files, so later changes to
    the source never reach it.
    """
    parts = [c.name for c in spark.catalog.listColumns(source) if c.isPartition]
    spark.sql(f"DROP TABLE IF EXISTS {_quote(destination)}")
    writer = spark.table(source).write.format("parquet").option("path", location)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(destination)
    return spark.table(destination)


def describe_table(spark: SparkSession, table: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, Spark SQL type, nullability, and the row count."""
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(table.schema.fields)],
        "ordinal int, column_name string, data_type string, nullable boolean",
    )
    return columns.withColumn("row_count", F.lit(scalar(table, F.count(F.lit(1)))).cast("long"))


def drop_table(spark: SparkSession, name: str) -> DataFrame:
    """Drops ``name`` with its data; a missing table is not an error.  Reports what happened."""
    existed = table_exists(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    return spark.createDataFrame(
        [(name, existed, table_exists(spark, name))], "table_name string, existed boolean, exists_after boolean"
    )
