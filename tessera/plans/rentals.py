"""Jobs that load the movie rental model with its constraints, and find what is bought together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.constraints import REASONS, Rules, check_rows
from tessera.operators.pairs import best_partners, shared_baskets
from tessera.session import unique_name, work_dir
from tessera.sinks.tables import write_table
from tessera.sources.tables import read_table

TEXT_LIMIT = 45
# In the order of loading: parents come before their children.
RENTAL_MODEL = {
    "movies": Rules(["mid"], {"title": TEXT_LIMIT}),
    "members": Rules(["member_id"], {"member_name": TEXT_LIMIT}),
    "reviews": Rules(["review_id"], {"review": TEXT_LIMIT}, {"mid": "movies", "member_id": "members"}),
    "movie_guests": Rules(
        ["mid", "member_id"], {}, {"mid": "movies", "member_id": "members"}, ["create_ts", "quantity"]
    ),
}


def load_model(
    sources: Mapping[str, DataFrame], model: Mapping[str, Rules], targets: Mapping[str, str], quarantine: str, base: str
) -> DataFrame:
    """Loads the tables of ``model`` in its order and sets rejected rows aside.

    Rows that meet the rules are appended to the table that ``targets`` names; a row whose
    parent was rejected is rejected as well.  The others go to the table ``quarantine`` as JSON,
    with their table and reason.  New tables lie under ``base``.  Returns the number of rows of
    each table that were read, loaded and rejected for each reason.
    """
    loaded: dict[str, DataFrame] = {}
    counts = []
    for name, rules in model.items():
        rows = sources[name]
        spark = rows.sparkSession
        check_rows(rows, rules, loaded).write.parquet(f"{base}/checked/{name}")
        checked = spark.read.parquet(f"{base}/checked/{name}")
        good = checked.where("reason IS NULL").select(*rows.columns)
        write_table(good, targets[name], f"{base}/{name}", "append")
        loaded[name] = good.select(*rules.key)
        rejected = checked.where("reason IS NOT NULL").select(
            F.lit(name).alias("table_name"),
            "reason",
            F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"),
            F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
        )
        write_table(rejected.drop("copy"), quarantine, f"{base}/quarantine", "append")
        number = F.coalesce(F.sum("copies"), F.lit(0))
        by_reason = [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("copies"))), F.lit(0)).alias(r) for r in REASONS]
        good_rows = F.count_if(F.col("reason").isNull())
        counts.append(
            checked.agg(number.alias("source_rows"), good_rows.alias("loaded_rows"), *by_reason).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def rental_model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the rental exports with their keys and text lengths enforced; counts per table."""
    sources = {name: read_table(spark, tables_dir, name) for name in RENTAL_MODEL}
    targets = {name: unique_name(name) for name in RENTAL_MODEL}
    return load_model(sources, RENTAL_MODEL, targets, unique_name("rejected_rows"), work_dir(spark, "rental_model"))


def movies_bought_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every purchased movie, the ``k`` other movies that most of its buyers also bought."""
    purchases = read_table(spark, tables_dir, "movie_guests")
    return best_partners(shared_baskets(purchases, "member_id", "mid"), k).select(
        F.col("item").alias("mid"), "rank", F.col("partner").alias("other_mid"), F.col("shared").alias("shared_members")
    )


# Reference SQL (DuckDB) for the jobs above.

MOVIES_BOUGHT_TOGETHER_SQL = """
WITH d AS (SELECT DISTINCT mid, member_id FROM movie_guests),
p AS (SELECT a.mid, b.mid AS other_mid, count(*) AS shared_members
      FROM d a JOIN d b ON a.member_id = b.member_id AND a.mid <> b.mid GROUP BY ALL),
r AS (SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY shared_members DESC, other_mid) AS INT) AS rank,
             other_mid, shared_members FROM p)
SELECT * FROM r WHERE rank <= 10
"""

RENTAL_MODEL_LOAD_SQL = """
WITH m AS (SELECT *, coalesce(length(title) > 45, false) AS long FROM movies),
b AS (SELECT *, coalesce(length(member_name) > 45, false) AS long FROM members),
lm AS (SELECT DISTINCT mid FROM m WHERE NOT long),
lb AS (SELECT DISTINCT member_id FROM b WHERE NOT long),
r AS (SELECT review_id, coalesce(length(review) > 45, false) AS long,
             mid NOT IN (FROM lm) OR member_id NOT IN (FROM lb) AS orphan FROM reviews),
g AS (SELECT mid, member_id, mid NOT IN (FROM lm) OR member_id NOT IN (FROM lb) AS orphan FROM movie_guests),
c AS (SELECT 'movies' AS table_name, count(*) AS source_rows, count(DISTINCT mid) FILTER (NOT long) AS loaded_rows,
             count_if(long) AS too_long, 0 AS missing_parent FROM m
      UNION ALL
      SELECT 'members', count(*), count(DISTINCT member_id) FILTER (NOT long), count_if(long), 0 FROM b
      UNION ALL
      SELECT 'reviews', count(*), count(DISTINCT review_id) FILTER (NOT long AND NOT orphan), count_if(long),
             count_if(NOT long AND orphan) FROM r
      UNION ALL
      SELECT 'movie_guests', count(*), count(DISTINCT (mid, member_id)) FILTER (NOT orphan), 0, count_if(orphan) FROM g)
SELECT *, source_rows - loaded_rows - too_long - missing_parent AS duplicate_key FROM c
"""
