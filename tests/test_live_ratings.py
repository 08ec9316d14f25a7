"""Streams of distinct ratings, sessions, burst alerts and leaderboards, stopped and started again, against plain Python.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from recflow.operators.asof import join_live_scores
from recflow.operators.sessions import join_pieces, session_pieces
from recflow.operators.windows import window_runs, window_statistics
from recflow.schemas import MESSAGE_SCHEMA
from recflow.sources.messages import valid_ratings
from recflow.streaming.bursts import ALERT_SCHEMA, start_burst_alerts
from recflow.streaming.distinct import read_distinct_ratings, start_distinct_ratings
from recflow.streaming.leaderboards import LeaderboardWriter, current_leaderboards, leaderboard_store, rank_windows
from recflow.streaming.sessions import current_sessions, session_store, start_sessions
from recflow.streaming.speed import PANE_SCHEMA, speed_store, start_speed_view
from recflow.streaming.topic import read_topic
from recflow.streaming.upserts import UpsertStore

START = dt.datetime(2025, 6, 1, 12)
MINUTE = dt.timedelta(minutes=1)


def message(offset: int, minute: float, user: int, event_minute: float | None = None, movie: int = 1, rating: float = 3.0, **extra):
    sent = START + (minute if event_minute is None else event_minute) * MINUTE
    body = {**extra, "user_id": user, "movie_id": movie, "rating": rating,
            "timestamp": int(sent.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}
    return offset, START + minute * MINUTE, bytearray(json.dumps(body).encode())


@pytest.fixture
def topic(spark, tmp_path):
    """Appends messages to a file topic and returns it as a stream."""
    def send(*messages):
        spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        return read_topic(spark, fmt="parquet", path=f"{tmp_path}/topic")
    return send


def finish(query) -> None:
    query.awaitTermination()


def distinct(spark, tmp_path, stream) -> str:
    finish(start_distinct_ratings(stream, f"{tmp_path}/distinct", f"{tmp_path}/checkpoint", available_now=True))
    return f"{tmp_path}/distinct"


def test_redelivered_ratings_count_once(spark, tmp_path, topic):
    distinct(spark, tmp_path, topic(message(1, 0, 7, 0), message(2, 1, 8, 0), message(3, 2, 7, 0, note="again"), message(4, 2, 9, -5000)))
    # After a restart: exactly 10 minutes after the kept one, later than that, and within 10 minutes of a dropped one only.
    folder = distinct(spark, tmp_path, topic(message(5, 10, 7, 0), message(6, 11.5, 8, 0), message(7, 12, 7, 0), message(8, 13, 7, 0, rating=4)))
    assert sorted(row.msg_offset for row in read_distinct_ratings(spark, folder).collect()) == [1, 2, 4, 6, 7, 8]


def test_bursts_raise_one_alert_each(spark, tmp_path, topic):
    def run(*messages):
        folder = distinct(spark, tmp_path, topic(*messages))
        finish(start_burst_alerts(read_distinct_ratings(spark, folder, stream=True), f"{tmp_path}/alerts", f"{tmp_path}/alerting", available_now=True))
        return {(r.msg_offset, r.user_id, r.first_time, r.alert_time) for r in spark.read.schema(ALERT_SCHEMA).parquet(f"{tmp_path}/alerts").collect()}

    first = run(*[message(k, k, 1, movie=k) for k in range(1, 5)], *[message(10 + k, k * 2 - 12, 2, movie=k) for k in range(9)])
    assert first == set()                                 # four quick ratings, and nine slow ones
    want = {(20, 1, START + MINUTE, START + 6 * MINUTE)}  # the fifth, exactly 5 minutes after the first
    assert run(message(20, 6, 1, movie=5), message(21, 6.5, 1, movie=6)) == want
    assert run(message(22, 6.6, 1, movie=7)) == want      # still the same burst
    later = [message(30 + k, 60 + k / 10, 1, movie=k) for k in range(6)]
    assert run(*later) == want | {(34, 1, START + 60 * MINUTE, START + 60.4 * MINUTE)}


def test_late_ratings_join_sessions(spark, tmp_path, topic):
    store = session_store(f"{tmp_path}/sessions")

    def run(*messages):
        folder = distinct(spark, tmp_path, topic(*messages))
        finish(start_sessions(read_distinct_ratings(spark, folder, stream=True), store, f"{tmp_path}/counting", available_now=True))
        batch = join_pieces(session_pieces(read_distinct_ratings(spark, folder)))
        found = sorted(tuple(row) for row in current_sessions(spark, store).collect())
        assert found == sorted(tuple(row) for row in batch.collect())
        return [((start - START) / MINUTE, (end - START) / MINUTE, n, mean) for _, start, end, n, mean in found]

    assert run(message(1, 0, 5, rating=1), message(2, 50, 5, rating=4), message(3, 80, 5)) == [(0, 0, 1, 1), (50, 50, 1, 4), (80, 80, 1, 3)]
    assert run(message(4, 90, 5, 25, rating=4)) == [(0, 50, 3, 3), (80, 80, 1, 3)]


def test_leaderboards_equal_the_batch_answer(spark, tmp_path, topic):
    pick = random.Random(5)
    sent = [message(k, k, pick.randrange(5), k - pick.choice([0, 0, 0, 45]), pick.randrange(16), pick.randint(1, 5)) for k in range(60)]
    catalog = spark.createDataFrame([(k, f"Movie {k}") for k in range(15)], "movie_id int, title string")
    writer = LeaderboardWriter(speed_store(f"{tmp_path}/speed"), leaderboard_store(f"{tmp_path}/boards"), catalog)
    for part in (sent[:30], sent[30:]):
        stream = topic(*part)
        finish(start_speed_view(stream, writer, f"{tmp_path}/ranking", available_now=True))
    sent = valid_ratings(spark.read.parquet(f"{tmp_path}/topic"))
    want = rank_windows(window_statistics(sent), catalog, writer.until_ms)
    found = sorted(map(tuple, current_leaderboards(spark, writer.boards).collect()))
    assert found == sorted(map(tuple, want.collect())) and max(row[2] for row in found) == 10


def test_leaderboards_do_not_read_back_all_windows(spark, tmp_path, topic, monkeypatch):
    writer = LeaderboardWriter(speed_store(f"{tmp_path}/speed"), leaderboard_store(f"{tmp_path}/boards"),
                               spark.createDataFrame([(1, "Movie 1")], "movie_id int, title string"))
    monkeypatch.setattr(writer.speed, "current", None)
    finish(start_speed_view(topic(message(1, 0, 1, 0, 1, 4)), writer, f"{tmp_path}/ranking", available_now=True))
    assert current_leaderboards(spark, writer.boards).count() == 60


def test_only_blocks_with_changed_panes_are_worked_on(spark):
    panes = spark.createDataFrame([(1, pane, 1, 4.0, 1, pane == 5) for pane in (5, 30, 900, 5000)],
                                  "movie_id int, pane long, n long, total double, rated long, changed boolean")
    runs = window_runs(panes, having=F.col("changed"))
    plan = runs._jdf.queryExecution().optimizedPlan().toString()
    # Plans are read from the bottom: unchanged blocks go before each pane's steps are made.
    assert plan.index("Generate inline") < plan.index("Filter (isnotnull(any_wanted")
    windows = {at: row.event_count for row in runs.collect() for at in range(row["at"], row.until)}
    assert windows == {at: 1 if at < -29 else 2 for at in range(-54, 6)}


def test_last_event_is_found_without_merging_panes(spark, tmp_path):
    store = UpsertStore(f"{tmp_path}/panes", ["pane", "movie_id"], PANE_SCHEMA)
    assert store.committed_rows(spark).count() == 0
    for batch_id in range(3):
        store.write_batch(spark.createDataFrame([(1, 1, batch_id + 1, 1.0, 1, 70 + batch_id, batch_id)], PANE_SCHEMA), batch_id)
    rows = store.committed_rows(spark, before=2)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.agg(F.max("last_event")).first()[0] == store.current(spark, before=2).first().last_event == 71


def test_live_scores_equal_brute_force(spark):
    pick = random.Random(9)
    seconds = [pick.choice([30 * pick.randrange(600), pick.randrange(18_000), 9_000 + pick.randrange(60)]) for _ in range(250)]
    events = [(k, pick.choice([0, 1, 1, 1, 2]), float(pick.randint(1, 5)), START + dt.timedelta(seconds=s)) for k, s in enumerate(seconds)]
    table = spark.createDataFrame(events, "msg_offset long, movie_id int, rating float, event_time timestamp")

    def score(movie, time):
        end = time - dt.timedelta(seconds=time.second % 30)
        while movie and end >= time - 60 * MINUTE:
            inside = [rating for _, other, rating, when in events if other == movie and end - 30 * MINUTE <= when < end]
            if inside:
                return end, sum(inside) / len(inside)
            end -= dt.timedelta(seconds=30)
        return None, None

    want = {k: score(movie, time) for k, movie, _, time in events}
    for block in (200, 720):
        found = join_live_scores(table, table, block_panes=block).collect()
        assert {row.msg_offset: (row.score_time, row.live_score) for row in found} == want
