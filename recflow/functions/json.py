"""JSON decoding and encoding of rating events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.schemas import EVENT_SCHEMA

# Strict JSON: no single quotes, no NaN/Infinity tokens or strings, no
# comments, no unquoted names.  Anything else becomes a null field.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

SEAL = "end of message"
SEALED_EVENTS = T.ArrayType(T.StructType([*EVENT_SCHEMA.fields, T.StructField(SEAL, T.StringType())]))


def body_text(value: Column) -> Column:
    """A message body as text, or null when it is not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def decode_event(value: Column) -> Column:
    """Parse a binary message body into the event struct.

    Integers that do not fit the field, numbers where an integer is
    expected, and strings where a number is expected become null; a body
    that is null, invalid UTF-8, truncated, not a JSON object or followed by
    other text gives null.
    """
    # Read as the first of two entries of an array.  The second one names a hash of the
    # body: it only comes back, as the second, if the body is a single JSON value.
    seal = F.xxhash64(value).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), body_text(value), F.lit(f',{{"{SEAL}":"'), seal, F.lit('"}]')),
                         SEALED_EVENTS, STRICT_JSON_OPTIONS)
    # The lambda names the parsed array, so that it is parsed once.
    event = F.transform(F.array(parsed), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))[SEAL] == seal), F.get(found, F.lit(0))))[0]
    return F.transform(F.array(event), lambda found: F.when(
        found.isNotNull(), F.struct(*[found[name].alias(name) for name in EVENT_SCHEMA.names])))[0]


def encode_event(user_id: Column, movie_id: Column, rating: Column, timestamp: Column) -> Column:
    """One JSON object per row in the event schema; null fields are left out."""
    return F.to_json(F.struct(
        user_id.cast("int").alias("user_id"),
        movie_id.cast("int").alias("movie_id"),
        rating.cast("float").alias("rating"),
        timestamp.cast("long").alias("timestamp"),
    ))
