"""Schemas shared by tables, streams and views."""

from pyspark.sql import types as T

# One rating event as carried by a message body and stored in the history.
EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("timestamp", T.LongType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The raw topic: one row per delivered message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The speed view: statistics per sliding window and movie.
SPEED_VIEW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("average_rating", T.DoubleType()),
])
SPEED_KEY = ["window_start", "window_end", "movie_id"]
