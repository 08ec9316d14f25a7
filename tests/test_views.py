"""Published snapshots, the upsert store and the stream jobs on hand-made data."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from recflow.operators.windows import pane_tasks, pane_totals, pane_window_statistics, window_statistics, windows_of_panes
from recflow.plans.layout import fresh_layout
from recflow.session import prepare
from recflow.sources.history import read_history
from recflow.sources.messages import archive_rows, decode_messages
from recflow.streaming.archive import start_archive
from recflow.streaming.speed import speed_store, start_speed_view
from recflow.streaming.topic import read_topic


def test_upsert_store_keeps_latest_batch_and_ignores_uncommitted(spark):
    layout = fresh_layout(spark, "test-upserts")
    store = speed_store(layout.speed_upserts)
    schema = "window_start timestamp, window_end timestamp, movie_id int, event_count long, average_rating double"
    t0, t1 = "2025-07-01 00:00:00", "2025-07-01 00:30:00"
    b0 = spark.sql(f"SELECT TIMESTAMP'{t0}' ws, TIMESTAMP'{t1}' we, 1 m, 2L c, 3.0D a") \
        .toDF(*[f.split()[0] for f in schema.split(", ")])
    b1 = b0.withColumn("event_count", F.lit(5).cast("long"))
    store.write_batch(b0, 0)
    store.write_batch(b1, 1)
    store.write_batch(b1, 1)
    b0.withColumn("event_count", F.lit(-1).cast("long")).withColumn("batch_id", F.lit(7).cast("long")) \
        .write.parquet(f"{layout.speed_upserts}/batches/batch_id=000000000007/attempt=unfinished")
    assert [r.event_count for r in store.current(spark).collect()] == [5]
    store.compact(spark)
    assert [r.event_count for r in store.read_snapshot(spark).collect()] == [5]
    assert [r.event_count for r in store.current(spark).collect()] == [5]


def made_up_topic(spark, folder, rows, chunk):
    """Write made-up messages as one topic file."""
    bodies = [(off, None, json.dumps(b).encode() if isinstance(b, dict) else b) for off, b in rows]
    spark.createDataFrame(bodies, "msg_offset long, broker_time timestamp, value binary") \
        .coalesce(1).write.parquet(f"{folder}/chunk-{chunk:03d}")


def test_streams_survive_restarts_and_equal_batch(spark):
    layout = fresh_layout(spark, "test-streams")
    topic_dir = f"{layout.root}/topic"
    base = 1751320000000
    early = [(i, {"user_id": i % 3, "movie_id": i % 2, "rating": 1 + i % 4, "timestamp": base + i * 41_000})
             for i in range(40)]
    late = [(100, {"user_id": 1, "movie_id": 1, "rating": 5, "timestamp": base - 7_200_000}),
            (101, b"not json"), (102, None), (103, {"user_id": 1, "movie_id": None, "rating": 2, "timestamp": base})]
    store = speed_store(layout.speed_upserts)
    for chunk, rows in enumerate([early[:20], early[20:], late]):
        made_up_topic(spark, topic_dir, rows, chunk)
        stream = read_topic(spark, fmt="parquet", path=f"{topic_dir}/chunk-*", maxFilesPerTrigger="1")
        for q in (start_archive(stream, layout.archive, layout.checkpoint("archive"), available_now=True),
                  start_speed_view(stream, store, layout.checkpoint("speed"), available_now=True)):
            q.awaitTermination()
    table = spark.read.parquet(f"{topic_dir}/chunk-*")
    archived = read_history(spark, layout.archive)
    expected = archive_rows(table)
    assert archived.count() == len(early) + len(late)
    assert archived.exceptAll(expected).count() == 0 and expected.exceptAll(archived).count() == 0
    batch = window_statistics(decode_messages(table, keep=()).filter(F.col("event_time").isNotNull()))
    current = store.current(spark)
    assert current.exceptAll(batch).count() == 0 and batch.exceptAll(current).count() == 0
    assert current.filter(F.col("movie_id").isNull()).count() == 60


def test_pane_statistics_equal_direct_windows(spark):
    # Made-up events: a hot movie, null ids, null and NaN ratings, a null
    # time, times before 1970 and events exactly on pane boundaries.
    base = 1_751_328_000_000
    rows = [(i % 2 if i % 7 else None, float(1 + i % 5) if i % 11 else None, base + i * 13_000)
            for i in range(300)]
    rows += [(5, float("nan"), base), (5, 4.0, base + 30_000), (6, 3.0, None),
             (7, 2.0, -45_000), (7, 5.0, -30_000), (7, 1.0, -1)]
    events = (spark.createDataFrame(rows, "movie_id int, rating float, ts long")
              .withColumn("event_time", F.timestamp_millis("ts")))
    direct = window_statistics(events.filter(F.col("event_time").isNotNull()))
    panes = pane_window_statistics(events)
    rounded = [df.withColumn("average_rating", F.round("average_rating", 9)) for df in (direct, panes)]
    assert panes.count() == direct.count()
    assert rounded[0].exceptAll(rounded[1]).count() == 0 and rounded[1].exceptAll(rounded[0]).count() == 0


def test_windows_are_not_shuffled(spark):
    events = spark.range(100).select(F.col("id").cast("int").alias("movie_id"), F.lit(3.0).alias("rating"),
                                     F.timestamp_seconds(F.col("id") * 40).alias("event_time"))
    plan = pane_window_statistics(events)._jdf.queryExecution().sparkPlan().toString()
    # From the result down: panes become windows only after they were grouped for the last time.
    assert "Generate explode(sequence(at" in plan.split("Window")[0] and "Aggregate" not in plan.split("Window")[0]


def test_panes_are_shuffled_before_their_steps_are_made(spark):
    panes = spark.range(9).selectExpr("1 AS movie_id", "id AS pane", "1L AS n", "3D AS total", "1L AS rated")
    plan = windows_of_panes(panes)._jdf.queryExecution().optimizedPlan().toString()
    # From the result down: an inline makes three steps of each pane.
    assert 0 < plan.index("inline(") < plan.index("RepartitionByExpression")


def test_more_panes_are_turned_into_windows_by_more_tasks(spark):
    events = spark.range(100).select((F.col("id") % 7).cast("int").alias("movie_id"), F.lit(3.0).alias("rating"),
                                     F.timestamp_seconds(F.col("id") * 40).alias("event_time"))
    panes = pane_totals(events)
    tasks = pane_tasks(panes, task_panes=10)
    windows, usual = windows_of_panes(panes, tasks=tasks), windows_of_panes(panes)
    assert tasks == windows.rdd.getNumPartitions() == 10
    assert windows.count() == usual.count() and windows.exceptAll(usual).count() == 0


def test_stream_state_is_kept_by_pane(spark, tmp_path):
    made_up_topic(spark, f"{tmp_path}/topic", [(0, {"user_id": 1, "movie_id": 1, "rating": 5, "timestamp": 1751320000000})], 0)
    store = speed_store(f"{tmp_path}/speed")
    query = start_speed_view(read_topic(spark, "parquet", f"{tmp_path}/topic/*"), store, f"{tmp_path}/checkpoint", available_now=True)
    query.awaitTermination()
    assert store.current(spark).count() == 60
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_windows_with_the_same_statistics_share_a_row(spark, tmp_path):
    # Made-up ratings: the second batch replaces some windows of the first.
    store = speed_store(f"{tmp_path}/speed")
    for chunk, minute in enumerate((0, 10)):
        made_up_topic(spark, f"{tmp_path}/topic", [(chunk, {"user_id": 1, "movie_id": 1, "rating": 5 - chunk, "timestamp": 1751320000000 + minute * 60_000})], chunk)
        start_speed_view(read_topic(spark, "parquet", f"{tmp_path}/topic/*"), store, f"{tmp_path}/checkpoint", available_now=True).awaitTermination()

    def counts(rows):
        return sorted((r["event_count"], r["average_rating"], r["count"]) for r in rows.groupBy("event_count", "average_rating").count().collect())

    want = [(1, 4.0, 20), (1, 5.0, 20), (2, 4.5, 40)]
    assert counts(store.current(spark)) == want and store.stored_rows(spark).count() <= 6
    store.compact(spark)
    assert counts(store.read_snapshot(spark)) == want and counts(store.current(spark)) == want


def test_state_store_default_leaves_a_chosen_store_alone(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        prepare(spark)
        assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
        # A made-up class name standing for a store the cluster picked itself.
        spark.conf.set(key, "org.example.OwnStateStoreProvider")
        prepare(spark)
        assert spark.conf.get(key) == "org.example.OwnStateStoreProvider"
    finally:
        spark.conf.set(key, before)
