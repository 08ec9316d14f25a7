"""Reports on changes over time, on made-up ratings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import duck
from helpers import assert_same_rows
from recflow.config import DEFAULT_AS_OF_MS
from recflow.plans import activity, trends
from recflow.plans.trends import add_ratings, compare_views, count_by_genre_and_month, period_stats, rising, summary_store

DAY = 86_400_000
RATINGS = "user_id int, movie_id int, rating float, timestamp long"


@pytest.mark.parametrize("job,sql", [
    (activity.ratings_with_live_score, activity.RATINGS_WITH_LIVE_SCORE_SQL),
    (trends.rising_movies, trends.RISING_MOVIES_SQL),
    (trends.ratings_by_genre_and_month, trends.RATINGS_BY_GENRE_AND_MONTH_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_matches_reference_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), duck(mid_dir).execute(sql).fetchall())


def test_view_changes(spark):
    old, new = (spark.createDataFrame(rows, "user_id int, movie_id int, rank int") for rows in (
        [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 10, 1)], [(1, 10, 1), (1, 12, 2), (1, 13, 3), (3, 10, 1)]))
    assert {tuple(row) for row in compare_views(old, new).collect()} == {
        (1, 11, "dropped", 2, None), (1, 12, "moved", 3, 2), (1, 13, "added", None, 3), (2, 10, "dropped", 1, None), (3, 10, "added", None, 1)}
    assert compare_views(new, new).count() == 0


def test_gaps_count_as_days_of_a_week(spark):
    first = DEFAULT_AS_OF_MS - 30 * DAY                    # 1 June; ratings of 2 that day and of 4 nine days later
    rows = [(user, 1, rating, first + day * DAY) for day, rating in ((0, 2.0), (9, 4.0)) for user in range(10)]
    catalog = spark.createDataFrame([(1, "One")], "movie_id int, title string")
    found = rising(spark.createDataFrame(rows, RATINGS), catalog, DEFAULT_AS_OF_MS).orderBy("day").collect()
    # From the first day with the later ratings to the last one whose week before holds the earlier ones.
    assert [row.day.day for row in found] == [10, 11, 12, 13, 14] and {row.rise for row in found} == {2.0}


def test_totals_count_each_rating_once(spark):
    catalog = spark.createDataFrame([(1, [" Drama", "Drama ", "War", ""]), (2, [])], "movie_id int, genres array<string>")
    rows = [(1, 1, 4.0, DEFAULT_AS_OF_MS), (2, 1, 2.0, None), (1, 2, 1.0, DEFAULT_AS_OF_MS - 1), (1, 9, 5.0, DEFAULT_AS_OF_MS)]
    found = {(row.genre, row.month and row.month.month): (row.n_ratings, row.mean_rating)
             for row in count_by_genre_and_month(spark.createDataFrame(rows, RATINGS), catalog).collect()}
    assert found == {("Drama", 7): (1, 4), ("War", 7): (1, 4), ("Drama", None): (2, 3), ("War", None): (2, 3),
                     (None, 7): (2, 4.5), (None, 6): (1, 1), (None, None): (4, 3)}


def test_merged_summaries_stay_near_the_exact_answer(spark, tmp_path):
    pick = random.Random(4)
    rows = [(pick.randrange(4000), 1, pick.choice([0.5, 1.0, 3.0, 3.5, 5.0]), DEFAULT_AS_OF_MS + pick.choice([0, 1, 5, 6]) * DAY) for _ in range(20_000)]
    store = summary_store(str(tmp_path))
    add_ratings(store, spark.createDataFrame(rows[:15_000], RATINGS), 0)
    for _ in range(2):                                     # the second time replaces the first
        add_ratings(store, spark.createDataFrame(rows[15_000:], RATINGS), 1)
    found = period_stats(store.current(spark), (1, 5)).collect()
    assert len(found) == 8
    for row in found:
        last = (row.end_date - dt.date(2025, 7, 1)).days
        inside = [r for r in rows if last - row.days < (r[3] - DEFAULT_AS_OF_MS) // DAY <= last]
        users, ratings = len({r[0] for r in inside}), sorted(r[2] for r in inside)
        assert row.n_ratings == len(inside) and abs(row.n_users - users) <= 0.05 * users
        for value, share in ((row.median_rating, 0.5), (row.p90_rating, 0.9)):
            assert sum(r < value for r in ratings) <= (share + 0.01) * len(ratings)
            assert sum(r <= value for r in ratings) >= (share - 0.01) * len(ratings)
