"""Input that once was lost, misread or stopped a job.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from recflow.functions.time import utc_date
from recflow.operators.windows import pane_window_statistics, recent_windows, window_statistics
from recflow.plans.ingest import message_quarantine
from recflow.plans.layout import Layout
from recflow.schemas import MESSAGE_SCHEMA
from recflow.sources.catalog import read_catalog_csv
from recflow.sources.csv import read_ratings_csv
from recflow.sources.messages import decode_messages
from recflow.streaming.speed import speed_store, start_early_events, start_speed_view
from recflow.streaming.topic import read_topic

START = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)


def body(movie: int, time: dt.datetime | int, **more) -> bytearray:
    ms = time if isinstance(time, int) else int(time.timestamp() * 1000)
    return bytearray(json.dumps({"user_id": 1, "movie_id": movie, "rating": 4.0, "timestamp": ms} | more).encode())


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "r.csv").write_text("timestamp,movie_id,rating,user_id\n99,7,4.5,1\n")
    assert [r.asDict() for r in read_ratings_csv(spark, str(tmp_path / "r.csv")).collect()] == \
        [{"user_id": 1, "movie_id": 7, "rating": 4.5}]
    (tmp_path / "m.csv").write_text('genres,year,title,movie_id\nDrama|War,1999,"A, ""B""",3\n')
    assert [tuple(r) for r in read_catalog_csv(spark, str(tmp_path / "m.csv")).collect()] == [(3, 'A, "B"', ["Drama", "War"])]


def test_text_after_an_event_makes_it_invalid(spark):
    good = bytes(body(1, START))
    values = [good, good + b" junk", good + good, good + b"," + good, b"[" + good + b"]", b" " + good + b"\n", b"", None, b"3", b"{"]
    rows = spark.createDataFrame([(k, v and bytearray(v)) for k, v in enumerate(values)], "msg_offset long, value binary")
    valid = {r.msg_offset for r in decode_messages(rows).collect() if r.movie_id == 1}
    assert valid == {0, 5}


def test_extreme_times_stop_no_job(spark):
    times = [-2 ** 63, 2 ** 63 - 1, 1_751_284_800_000_000_000, -9_223_372_036_854_775, 9_223_372_036_854_775, 1_751_284_800_000]
    rows = spark.createDataFrame([(k, body(1, t)) for k, t in enumerate(times)], "msg_offset long, value binary")
    events = decode_messages(rows)
    assert events.filter(F.col("event_time").isNotNull()).select("msg_offset").collect() == [(5,)]
    assert window_statistics(events).count() == pane_window_statistics(events).count() == 60
    dates = events.select(utc_date(F.col("timestamp"))).collect()
    assert [r[0] for r in dates] == [None] * 5 + [START.date()]


@pytest.fixture
def early_topic(spark, tmp_path):
    """A first file with an event of 2030 and a second one with events on time."""
    first = [(0, START, body(1, START)), (1, START, body(1, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)))]
    later = START + dt.timedelta(minutes=5)
    second = [(2 + k, later, body(2, later)) for k in range(3)]
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/topic/{name}")
    return read_topic(spark, "parquet", f"{tmp_path}/topic/*", maxFilesPerTrigger="1")


def test_a_future_event_does_not_make_others_late(spark, tmp_path, early_topic):
    store = speed_store(f"{tmp_path}/speed")
    start_speed_view(early_topic, store, f"{tmp_path}/c1", available_now=True, watermark="10 minutes").awaitTermination()
    counts = {r.movie_id: r.n for r in store.current(spark).groupBy("movie_id").agg(F.max("event_count").alias("n")).collect()}
    assert counts == {1: 1, 2: 3}
    start_early_events(early_topic, f"{tmp_path}/early", f"{tmp_path}/c2", available_now=True).awaitTermination()
    assert [r.msg_offset for r in spark.read.parquet(f"{tmp_path}/early").collect()] == [1]


def test_future_windows_are_not_recent(spark):
    ms = int(START.timestamp() * 1000)
    windows = spark.range(2).select(F.timestamp_millis(F.lit(ms) + F.col("id") * 86_400_000).alias("window_start")) \
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 30 MINUTES"))
    assert recent_windows(windows, ms + 1000, 1).count() == 1


def test_quarantine_can_be_repeated(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path))
    assert message_quarantine(spark, small_dir, layout).count() == message_quarantine(spark, small_dir, layout).count()
