"""Mixing sources to target weights.

Every row gets a hash-random key.  Within a source, rows stand in the order of that key; the
running sum of their sizes is computed in slices of the key range, so no task holds a whole
source.  A source contributes whole epochs while its target allows, and then the rows up to
the exact remainder of its budget.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import staged
from tessera.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
# Rows that one slice of a source's key range holds on average.
SLICE_ROWS = 50_000
SEED = 17


WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def order_key(seed: int = SEED, content_key: Column | str = "content_key") -> Column:
    """The place of a row in the random order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", content_key)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """The target of each source, from one row per source with ``source`` and ``source_size``.

    Sources take the weights in turn, in the order of their code points, null last, and share
    the total size by weight.  A target stops at ``max_epochs`` times the source's size; the
    excess goes to the others by weight until no target is above its limit.  That fixed point
    is one common rate per unit of weight, found by filling the sources in the order in which
    they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    filled = limited.withColumn(
        "rate",
        (
            F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
        )
        / (
            F.sum("weight").over(everything)
            - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        ),
    )
    # The rate that holds is that of the first source that does not reach its limit; filling
    # further sources to their limits only lowers it.
    rate = F.max(F.when(F.col("full_at") >= F.col("rate"), F.col("rate"))).over(everything)
    return filled.select(
        "source",
        "source_size",
        F.least(F.col("limit"), F.coalesce(rate, F.col("full_at")) * F.col("weight")).alias(
            "target"
        ),
    )


def mix_sources(
    rows: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How much of each row a mixture takes.

    ``rows`` has ``doc_id``, ``source``, ``size`` and ``content_key``, a hash of the row's
    content; further columns stay.  Adds ``source_size``, ``target`` and ``taken``, the units
    taken with repeats counted.  The row at the end of a budget is taken in part, so a
    source's sum equals its target rounded to a whole unit.  No row is taken more than
    ``max_epochs`` times.  Reruns agree: the random order depends on the seed and the row
    alone.  A null source is a source of its own.  An empty table gives an empty result.
    """
    keyed = staged(
        rows.withColumn("_key", order_key(seed)), "mixing"
    )
    slices = int(keyed.count() // SLICE_ROWS) + 1
    # The upper 31 bits of the key, scaled to the number of slices.
    part = F.floor((F.shiftright("_key", 33) + F.lit(1 << 30)) * F.lit(slices) / F.lit(1 << 31))
    keyed = keyed.withColumn("_slice", part.cast("int"))
    parts = keyed.groupBy("source", "_slice").agg(F.sum("size").alias("_part_size"))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("_part_size").alias("source_size")), weights, max_epochs
    )
    earlier = (
        Window.partitionBy("source")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = parts.select(
        "source",
        "_slice",
        F.coalesce(F.sum("_part_size").over(earlier), F.lit(0)).alias("_offset"),
    )
    offsets = offsets.alias("o").join(
        targets.alias("t"), F.expr("o.source <=> t.source")
    ).select("o.source", "_slice", "_offset", "source_size", "target")
    within = (
        Window.partitionBy("source", "_slice")
        .orderBy("_key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = keyed.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget = F.round("target").cast("long")
    rest = F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = rest - F.col("_offset") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return (
        placed.alias("p")
        .join(offsets.alias("o"), F.expr("p.source <=> o.source AND p._slice = o._slice"))
        .select("p.*", "source_size", "target", taken.cast("long").alias("taken"))
        .drop("_key", "_slice", "_before")
    )


def mixture(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``source``, ``text``, ...) mixed to the target weights.

    A document comes once for each time that the mixture takes it.  The one at the end of a
    source's budget is kept whole, so a source exceeds its target by less than one document.
    Documents without words weigh nothing and are left out.
    """
    sizes = documents.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("content_key"),
    )
    # Within a source, the rows up to some key are taken once more than the others.
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    sources = (
        mix_sources(sizes)
        .where("size > 0")
        .groupBy("source", times.alias("_times"))
        .agg(F.max(order_key()).alias("_last"))
        .groupBy(F.col("source").alias("_source"))
        .agg(
            F.min("_times").alias("_least"),
            F.max("_times").alias("_most"),
            F.max_by("_last", "_times").alias("_last"),
        )
    )
    key = order_key(content_key=F.xxhash64("text"))
    copies = F.when(key <= F.col("_last"), F.col("_most")).otherwise(F.col("_least"))
    names = documents.columns
    return (
        documents.where(F.col("text").rlike(WORD))
        .join(staged(sources, "mixing"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*names)
    )


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture takes that weighs the sources 5, 2, 1."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("content_key"),
    )
    return mix_sources(documents).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
