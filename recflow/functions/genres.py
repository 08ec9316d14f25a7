"""Genre label handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_genres(text: Column) -> Column:
    """Split pipe-separated genres exactly: no trimming or deduplication; null or '' gives []."""
    return F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<string>")) \
        .otherwise(F.split(text, r"\|", -1))


# Outer white space of any Unicode kind: tab to carriage return, NEL and the
# Z classes (spaces, line and paragraph separators).  The pattern reads the
# same in Java and RE2.
LABEL_TRIM_RE = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def clean_label(label: Column) -> Column:
    """Trim outer white space of any Unicode kind; an empty result becomes null."""
    trimmed = F.regexp_replace(label, LABEL_TRIM_RE, "")
    return F.when(trimmed != F.lit(""), trimmed)
