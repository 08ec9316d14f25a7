"""The movie catalog: one row per movie with its genre list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.functions.genres import split_genres
from recflow.session import prepare

def build_catalog(listing: DataFrame) -> DataFrame:
    """Deduplicate a catalog listing and split its genres.

    When an id is listed more than once the row with the least title, then
    the least genres text (null as empty), wins.
    """
    best = F.min(F.struct(
        F.col("title").alias("t"),
        F.coalesce(F.col("genres"), F.lit("")).alias("g"),
        F.col("genres").alias("raw"),
    ))
    return (listing.select(F.col("movie_id").try_cast("int").alias("movie_id"), "title", "genres")
            .filter(F.col("movie_id").isNotNull())
            .groupBy("movie_id").agg(best.alias("best"))
            .select("movie_id", F.col("best.t").alias("title"),
                    split_genres(F.col("best.raw")).alias("genres")))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``movies.csv`` (header, quoted titles) into the catalog; columns are found by name."""
    prepare(spark)
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .csv(path))
    return build_catalog(raw)
