"""Jobs over the film catalogue (``biopic_catalog``): cleaning, summaries and new movie ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleaning import drop_missing, flag_present, scale_round
from tessera.operators.ordering import assign_surrogate_keys as number_after, global_ranks
from tessera.session import scalar, unique_name, work_dir
from tessera.sinks.tables import write_table
from tessera.sources.tables import read_table

CATALOG_OUTPUT = (
    "title", "year_release", "earnings", "country", "type_of_subject", "lead_actor_actress", "lead_actor_actress_known",
)


def clean_catalog(spark: SparkSession, tables_dir: str, first_year: int = 1990) -> DataFrame:
    """The cleaning recipe, in order: distinct rows, rename, drop unknown earnings, films from
    ``first_year`` on, known-lead flag, earnings in millions (2 decimals), seven columns,
    ranked by earnings descending (ties share a rank)."""
    films = read_table(spark, tables_dir, "biopic_catalog").distinct().withColumnRenamed("box_office", "earnings")
    films = drop_missing(films, ["earnings"]).filter(F.col("year_release") >= first_year)
    films = flag_present(films, "lead_actor_actress", "lead_actor_actress_known")
    films = films.withColumn("earnings", scale_round(F.col("earnings"))).select(*CATALOG_OUTPUT)
    return global_ranks(films, "earnings", descending=True).orderBy("rank", "title")


def catalog_subject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject type, country and decade: films, earnings in millions and known-lead share."""
    films = read_table(spark, tables_dir, "biopic_catalog").distinct()
    films = films.filter(F.col("box_office").isNotNull() & F.col("year_release").isNotNull())
    decade = (F.floor(F.col("year_release") / 10) * 10).cast("int")
    return films.groupBy("type_of_subject", "country", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("films"),
        (F.sum("box_office") / F.lit(1_000_000.0)).alias("earnings_millions"),
        F.avg(F.col("lead_actor_actress").isNotNull().cast("double")).alias("known_lead_share"),
    )


def assign_surrogate_keys(spark: SparkSession, tables_dir: str, movies_table: str | None = None) -> DataFrame:
    """Consecutive movie ids for catalogue titles not yet among the movies, after the largest mid.

    The new titles are appended to a movies table (a copy, under the shared work folder,
    unless ``movies_table`` names one) with their ids and null price.
    """
    movies = read_table(spark, tables_dir, "movies")
    titles = read_table(spark, tables_dir, "biopic_catalog").select("title").filter(F.col("title").isNotNull())
    known = movies.select("title").filter(F.col("title").isNotNull())
    new_titles = titles.join(known, "title", "left_anti")
    top = scalar(movies, F.coalesce(F.max("mid"), F.lit(0)).cast("long"))
    result = number_after(new_titles, "title", top, out="mid")
    target = movies_table or unique_name("movies")
    location = work_dir(spark, "assign_surrogate_keys")
    if movies_table is None:
        write_table(movies, target, location, "overwrite")
    write_table(result.select("mid", "title", F.lit(None).cast("decimal(2,0)").alias("price")), target, location, "append")
    return result


# Reference SQL (DuckDB) stating what the jobs above return, over the tables as views.

CLEAN_CATALOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM biopic_catalog),
f AS (SELECT title, year_release,
             CAST(round(CAST(box_office AS DECIMAL(38,10)) / 1000000, 2) AS DOUBLE) AS earnings,
             country, type_of_subject, lead_actor_actress,
             lead_actor_actress IS NOT NULL AS lead_actor_actress_known
      FROM d WHERE box_office IS NOT NULL AND year_release >= 1990)
SELECT *, rank() OVER (ORDER BY earnings DESC) AS rank FROM f
"""

CATALOG_SUBJECT_SQL = """
WITH d AS (SELECT DISTINCT * FROM biopic_catalog)
SELECT type_of_subject, country, CAST(floor(year_release / 10) * 10 AS INTEGER) AS decade, count(*) AS films,
       sum(box_office) / 1000000.0 AS earnings_millions,
       avg(CASE WHEN lead_actor_actress IS NOT NULL THEN 1.0 ELSE 0.0 END) AS known_lead_share
FROM d WHERE box_office IS NOT NULL AND year_release IS NOT NULL GROUP BY ALL
"""

SURROGATE_KEYS_SQL = """
WITH t AS (SELECT DISTINCT title FROM biopic_catalog
           WHERE title IS NOT NULL AND title NOT IN (SELECT title FROM movies WHERE title IS NOT NULL)),
m AS (SELECT coalesce(max(mid), 0) AS top FROM movies)
SELECT title, CAST(top + row_number() OVER (ORDER BY title) AS BIGINT) AS mid FROM t, m
"""
