"""Message decoding, quarantine and export on hand-made message bodies."""

from __future__ import annotations

from pyspark.sql import functions as F

from recflow.plans.ingest import export_messages
from recflow.sources.csv import parse_csv_ratings
from recflow.sources.messages import decode_messages, quarantine

# Made-up message bodies covering the malformed shapes a topic can deliver.
BODIES = {
    0: b'{"user_id": 1, "movie_id": 2, "rating": 4, "timestamp": 1751328000000}',
    1: b'{"timestamp":5,"rating":3.5,"movie_id":7,"user_id":8,"note":"s\xc3\xa9ance"}',
    2: b'{"user_id": "289", "movie_id": 1, "rating": 5.0, "timestamp": 7}',
    3: b'{"user_id": 23, "movie_id": 11.0, "rating": "4.0", "timestamp": 7}',
    4: b'{"user_id": 3000000000, "movie_id": 2, "rating": 1, "timestamp": 7.5}',
    5: b'{"user_id": 1, "movie_id": 2, "rating": 4.0, "timest',
    6: b'user_id=1;movie_id=2;rating=4.0',
    7: b'',
    8: None,
    9: b'\xff\xfe{"user_id": 1, "movie_id": 2, "rating": 4.0, "timestamp": 7}',
    10: b'[1, 2, 3]',
    11: b'{"user_id": 1, "movie_id": 2, "rating": NaN, "timestamp": 7}',
    12: b'{"user_id": null, "movie_id": 2}',
    13: b'  {"user_id" : -4 ,"movie_id":0, "rating": 0.5, "timestamp": -1}  ',
}

EXPECTED = {
    0: (1, 2, 4.0, 1751328000000),
    1: (8, 7, 3.5, 5),
    2: (None, 1, 5.0, 7),
    3: (23, None, None, 7),
    4: (None, 2, 1.0, None),
    5: (None, None, None, None),
    6: (None, None, None, None),
    7: (None, None, None, None),
    8: (None, None, None, None),
    9: (None, None, None, None),
    10: (None, None, None, None),
    11: (None, None, None, None),
    12: (None, 2, None, None),
    13: (-4, 0, 0.5, -1),
}


def messages(spark, bodies):
    return spark.createDataFrame(
        [(k, None, v) for k, v in bodies.items()], "msg_offset long, broker_time timestamp, value binary")


def test_decode_turns_malformed_content_into_nulls(spark):
    rows = decode_messages(messages(spark, BODIES)).collect()
    got = {r.msg_offset: (r.user_id, r.movie_id, r.rating, r.timestamp) for r in rows}
    assert got == EXPECTED
    times = {r.msg_offset: r.event_time for r in rows}
    assert times[0].isoformat() == "2025-07-01T00:00:00"
    assert times[5] is None


def test_text_after_an_event_makes_the_body_invalid(spark):
    event = b'{"user_id": 1, "movie_id": 2, "rating": 3, "timestamp": 4}'
    tails = [b"] junk", b"]", b"],[1", b",{}", b', "a": 1', b"}", b",", b" x"]
    rows = decode_messages(messages(spark, dict(enumerate([event, event + b" \n", *(event + tail for tail in tails)])))).collect()
    assert sorted(r.msg_offset for r in rows if r.user_id == 1) == [0, 1]
    assert all(r.movie_id is r.rating is r.timestamp is None for r in rows if r.msg_offset > 1)


def test_quarantine_lists_failed_fields_in_order(spark):
    rows = {r.msg_offset: r for r in quarantine(messages(spark, BODIES)).collect()}
    assert set(rows) == set(BODIES) - {0, 1, 13}
    assert rows[2].null_fields == "user_id"
    assert rows[3].null_fields == "movie_id,rating"
    assert rows[4].null_fields == "user_id,timestamp"
    assert rows[5].null_fields == "user_id,movie_id,rating,timestamp"
    assert rows[8].value is None
    assert rows[9].value.startswith("�") and rows[9].value.endswith('"timestamp": 7}')


def test_valid_message_is_not_quarantined(spark):
    decoded = spark.createDataFrame([(1, None, b'{"user_id": 1, "movie_id": 2, "rating": 1.0, "timestamp": 3}')],
                                    "msg_offset long, broker_time timestamp, value binary")
    assert quarantine(decoded).count() == 0


def test_export_round_trips_through_decode(spark):
    # Made-up CSV fields, including ones that import as nulls.
    text = spark.createDataFrame(
        [(2, "1", "10", "4.5"), (3, " 2 ", "20", "3"), (4, "NA", "30", "4,5"), (5, "1", "10", "4.5")],
        "line_no long, user_id string, movie_id string, rating string")
    imported = parse_csv_ratings(text).select("user_id", "movie_id", "rating")
    sent = export_messages(imported, 1751328000000)
    back = decode_messages(sent.select(F.lit(0).cast("long").alias("msg_offset"),
                                       F.col("value").cast("binary").alias("value")))
    got = sorted(back.select("user_id", "movie_id", "rating", "timestamp").collect(), key=str)
    want = sorted([(r.user_id, r.movie_id, r.rating, 1751328000000) for r in imported.collect()], key=str)
    assert [tuple(r) for r in got] == want
