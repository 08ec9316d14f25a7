"""Ratings held as CSV text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.session import prepare

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"

def _trimmed(col: str) -> Column:
    return F.regexp_replace(F.col(col), _EDGE_SPACE, "")


def parse_int_text(col: str) -> Column:
    """An optional minus sign and ASCII digits that fit in 32 bits, else null."""
    text = _trimmed(col)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))


def parse_rating_text(col: str) -> Column:
    """ASCII digits with at most one decimal point, as float, else null."""
    text = _trimmed(col)
    ok = text.rlike(r"^[0-9]*\.?[0-9]*$") & text.rlike(r"[0-9]")
    return F.when(ok, text.try_cast("float"))


def parse_csv_ratings(text_rows: DataFrame) -> DataFrame:
    """Typed rating rows from text fields; a bad field is null and leaves the others intact."""
    keep = [c for c in text_rows.columns if c not in ("user_id", "movie_id", "rating")]
    return text_rows.select(
        *keep,
        parse_int_text("user_id").alias("user_id"),
        parse_int_text("movie_id").alias("movie_id"),
        parse_rating_text("rating").alias("rating"),
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV file (header row; columns are found by name, others ignored) into typed rows."""
    prepare(spark)
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return parse_csv_ratings(raw.select("user_id", "movie_id", "rating"))
