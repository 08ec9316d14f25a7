"""Requests answered from published views, and the summaries beside them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recflow.operators.ranking import check_top_n
from recflow.plans.dashboard import (PublishedViews, hourly_activity, publish_views, serve_from_published_views,
                                     summarise_ratings)
from recflow.plans.layout import Layout
from recflow.plans.serving import leaderboards, single_user_recommendations, speed_leaderboard, trending_movies
from recflow.plans.training import als_batch_view, coverage
from recflow.schemas import MESSAGE_SCHEMA
from helpers import assert_same_rows
from test_faulty_input import START, body


@pytest.fixture(scope="module")
def layout(spark, small_dir, tmp_path_factory):
    layout = Layout(str(tmp_path_factory.mktemp("views")))
    publish_views(spark, small_dir, layout)
    return layout


def test_published_answers_equal_recomputed_ones(spark, small_dir):
    rows = serve_from_published_views(spark, small_dir).collect()
    want = {("recommendations", 1): single_user_recommendations(spark, small_dir, 13, check_top_n(12)),
            ("trending", 1): trending_movies(spark, small_dir, 12)}
    want |= {("leaderboard", h): speed_leaderboard(spark, small_dir, h, 10) for h in (1, 24, 168)}
    for (request, hours), frame in want.items():
        got = [(r.rank, r.movie_id) for r in sorted(rows, key=lambda r: r["rank"]) if (r.request, r.window_hours) == (request, hours)]
        assert got == [(r["rank"], r.movie_id) for r in frame.orderBy("rank").collect()]


def test_a_profile_is_stored_once(spark, layout):
    stored = spark.read.parquet(layout.profiles)
    users = PublishedViews(spark, layout).batch.select("user_id")
    new = users.join(stored, "user_id", "left_anti").orderBy("user_id").first()[0]
    for user in (new, 2_000_000_000):   # the second one is in no view
        first = PublishedViews(spark, layout).recommendations(user).collect()
        again = PublishedViews(spark, layout).recommendations(user).collect()
        assert first == again and bool(first) == (user == new)
        assert spark.read.parquet(layout.profiles).filter(F.col("user_id") == user).count() == 1


def test_summary_of_hand_made_ratings(spark):
    clean = spark.createDataFrame([(1, 0, 2.0), (1, 0, 4.0), (2, 5, 3.0), (2, 9, 1.0)], "user_id int, movie_id int, rating float")
    catalog = spark.createDataFrame([(0, "zero"), (5, "five"), (6, "six")], "movie_id int, title string")
    assert {tuple(r) for r in summarise_ratings(clean, catalog).collect()} == {(0, "zero", 2, 3.0, 1.0), (5, "five", 1, 3.0, 0.0)}
    some = spark.createDataFrame([(1,)], "user_id int"), spark.createDataFrame([(0,), (5,)], "movie_id int")
    assert coverage(clean, *some).collect() == [(4, 2, 0.5)]
    assert coverage(clean.limit(0), *some).collect() == [(0, 0, None)]


def test_hours_without_messages_are_listed(spark):
    hour = dt.timedelta(hours=1)
    rows = [(0, START, body(1, START)), (1, START + hour * 0.99, bytearray(b"?")), (2, START + 2 * hour, body(1, START))]
    got = hourly_activity(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("hour") \
        .select(F.unix_seconds("hour"), "n_messages", "n_events").collect()
    first = int(START.timestamp())
    assert [tuple(r) for r in got] == [(first, 2, 1), (first + 3600, 0, 0), (first + 7200, 1, 1)]


def test_batch_layer_recommends_five_movies_from_0_to_10(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path))
    view = als_batch_view(spark, small_dir, layout)
    sizes = view.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("rating").alias("lo"), F.max("rating").alias("hi"))
    worst = sizes.agg(F.min("n"), F.max("n"), F.min("lo"), F.max("hi")).first()
    assert tuple(worst) == (5, 5, 0.0, 10.0)
    assert spark.read.parquet(layout.training_runs).select("coverage").first()[0] > 0


def test_leaderboards_share_one_pass_and_equal_single_ones(spark, small_dir):
    boards = leaderboards(spark, small_dir, hours=(0, 1, 30), top_n=7)
    assert boards._jdf.queryExecution().executedPlan().toString().count("rating_messages.parquet") == 1
    single = [row for hours in (0, 1, 30) for row in speed_leaderboard(spark, small_dir, hours, top_n=7).select(*boards.columns).collect()]
    assert_same_rows(boards.collect(), single)
