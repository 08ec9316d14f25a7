"""Score arithmetic of the batch and serving layers.

All of it is plain column arithmetic in double precision; divisions are
guarded because Spark runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int) -> Column:
    """Round to ``places`` decimals with ties going up: floor(x * 10^p + 0.5) / 10^p."""
    scale = float(10 ** places)
    return F.floor(x.cast("double") * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def min_max_scale(x: Column, lo: Column, hi: Column, top: float = 10.0) -> Column:
    """(x - lo) / (hi - lo) * top, or ``top`` when the range is empty."""
    x, lo, hi = x.cast("double"), lo.cast("double"), hi.cast("double")
    return F.when(hi == lo, F.lit(top)).otherwise((x - lo) / (hi - lo) * F.lit(top))


def normalize(x: Column, lo: float, hi: float, top: float = 10.0) -> Column:
    """Normalise on a fixed range; not clamped, so values outside map beyond [0, top]."""
    if hi == lo:
        return F.lit(top)
    return (x.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(top)


def genre_similarity(movie_genres: Column, user_genres: Column) -> Column:
    """Share of the movie's genre labels (repeats counted) found in the user's list.

    Exact text comparison; 0.0 when either list is null or empty.
    """
    matched = F.size(F.filter(movie_genres, lambda g: F.array_contains(user_genres, g)))
    total = F.size(movie_genres)
    usable = (movie_genres.isNotNull() & user_genres.isNotNull()
              & (total > 0) & (F.size(user_genres) > 0))
    return F.when(usable, matched.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def blend(batch: Column, speed: Column, alpha: float) -> Column:
    """alpha * batch + (1 - alpha) * speed."""
    return F.lit(alpha) * batch.cast("double") + F.lit(1.0 - alpha) * speed.cast("double")


def final_score(batch: Column, speed: Column, similarity: Column, alpha: float,
                batch_lo: float, batch_hi: float, speed_lo: float, speed_hi: float) -> Column:
    """Blend of the normalised batch and speed scores, boosted by genre similarity."""
    merged = blend(normalize(batch, batch_lo, batch_hi), normalize(speed, speed_lo, speed_hi), alpha)
    return merged * (F.lit(1.0) + similarity.cast("double"))
