"""CSV text parsing, catalog building and genre labels on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from recflow.functions.genres import clean_label, split_genres
from recflow.sources.catalog import build_catalog
from recflow.sources.csv import parse_csv_ratings


def test_csv_fields_parse_strictly(spark):
    # Made-up CSV fields in the shapes a hand-edited ratings file holds.
    rows = [
        (1, " 12 ", "7", "4"), (2, "\t-3\n", "0", "4.5"), (3, "12.0", "1e3", ".5"),
        (4, "NA", "abc", "4,5"), (5, None, "", "four"), (6, "3000000000", "5", "nan"),
        (7, "007", "2147483647", "10."), (8, "+5", "-2147483648", " 3.25 "),
    ]
    text = spark.createDataFrame(rows, "line_no long, user_id string, movie_id string, rating string")
    got = {r.line_no: (r.user_id, r.movie_id, r.rating) for r in parse_csv_ratings(text).collect()}
    assert got == {
        1: (12, 7, 4.0), 2: (-3, 0, 4.5), 3: (None, None, 0.5), 4: (None, None, None),
        5: (None, None, None), 6: (None, 5, None), 7: (7, 2147483647, 10.0),
        8: (None, -2147483648, 3.25),
    }


def test_genres_split_exactly(spark):
    df = spark.createDataFrame([("Drama|Drama",), ("Comedy|",), (" Drama",), ("",), (None,),
                                ("(no genres listed)",)], "g string")
    got = [r.x for r in df.select(split_genres(F.col("g")).alias("x")).collect()]
    assert got == [["Drama", "Drama"], ["Comedy", ""], [" Drama"], [], [], ["(no genres listed)"]]


def test_labels_trim_unicode_space(spark):
    df = spark.createDataFrame([(" Drama",), (" Drama　",), ("\t\n",), ("drama",)], "g string")
    got = [r.x for r in df.select(clean_label(F.col("g")).alias("x")).collect()]
    assert got == ["Drama", "Drama", None, "drama"]


def test_catalog_keeps_least_title_then_genres(spark):
    listing = spark.createDataFrame(
        [("1", "B", "Drama"), ("1", "A", "Horror"), ("1", "A", None), ("2", "Z", "X|Y"), (None, "Q", "Q"),
         ("3", "C", "")], "movie_id string, title string, genres string")
    got = {r.movie_id: (r.title, r.genres) for r in build_catalog(listing).collect()}
    assert got == {1: ("A", []), 2: ("Z", ["X", "Y"]), 3: ("C", [])}
