"""Serving jobs: profiles, hybrid recommendations, trending, leaderboard and summaries.

Every query is one lazy plan over the views that answers for all users at
once; one user's answer is a filter on the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.config import DASHBOARD_TOP_N, DEFAULT_AS_OF_MS, LEADERBOARD_HOURS, SCORING
from recflow.functions.genres import LABEL_TRIM_RE, clean_label
from recflow.functions.scores import blend, final_score, genre_similarity, round_half_up
from recflow.functions.time import to_epoch_ms
from recflow.operators.ranking import check_top_n, rank_within, top_n_global
from recflow.operators.windows import events_as_of, pane_totals, recent_run_windows, recent_windows, window_runs
from recflow.plans.activity import latest_scores, latest_scores_cte, speed_view_as_of, window_stats_cte
from recflow.plans.ingest import CATALOG_CTE, catalog_frame, decoded_messages
from recflow.plans.layout import Layout, fresh_layout
from recflow.plans.training import RECOMMENDATIONS_CTE, scaled_recommendations
from recflow.sources.staging import materialize
from recflow.sources.tables import stored_profiles

SCORE_PLACES = 6


def usable_batch_rows(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Batch rows with a real movie id (not null, not 0) that the catalog knows."""
    rows = batch.filter(F.col("movie_id").isNotNull() & (F.col("movie_id") != 0))
    return rows.join(catalog, "movie_id")


# ---------------------------------------------------------------- profiles

def infer_preferences(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each batch user's two most frequent genre labels among their recommended movies.

    Labels are counted per occurrence with exact text; ties go to the label
    met first in batch-rank order and list position.  Users whose rows give
    no label get ``[]``.  Groups are at most k movies per user.
    """
    labels = usable_batch_rows(batch, catalog).select(
        "user_id", "rank", F.posexplode("genres").alias("pos", "genre"))
    counted = labels.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("rank", "pos")).alias("first"))
    top = rank_within(counted, ["user_id"], [F.col("n").desc(), F.col("first")], "g").filter(F.col("g") <= 2)
    prefs = top.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("g", "genre"))).alias("l")) \
        .select("user_id", F.transform("l", lambda x: x["genre"]).alias("preferred_genres"))
    users = batch.select("user_id").distinct()
    return users.join(prefs, "user_id", "left").select(
        "user_id", F.coalesce("preferred_genres", F.array().cast("array<string>")).alias("preferred_genres"))


def first_stored(stored: DataFrame) -> DataFrame:
    """One stored profile per user: the earliest, then the least genres joined by '|'."""
    pick = F.min(F.struct("stored_at", F.array_join("preferred_genres", "|").alias("j"), "preferred_genres"))
    return stored.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(pick.alias("p")) \
        .select("user_id", F.col("p.preferred_genres").alias("preferred_genres"))


def resolve_profiles(stored: DataFrame, batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id, preferred_genres, source``: a stored profile wins, otherwise the inferred one."""
    kept = first_stored(stored).withColumn("source", F.lit("stored"))
    inferred = infer_preferences(batch, catalog).join(kept.select("user_id"), "user_id", "left_anti") \
        .withColumn("source", F.lit("inferred"))
    return kept.unionByName(inferred)


def profile_store(spark: SparkSession, data_dir: str, layout: Layout | None) -> DataFrame:
    """Stored profiles: the profile table plus profiles appended by earlier runs."""
    stored = stored_profiles(spark, data_dir)
    if layout is None:
        return stored
    try:
        appended = spark.read.schema(stored.schema).parquet(layout.profiles)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return stored
        raise
    return stored.unionByName(appended)


def store_profiles(profiles: DataFrame, layout: Layout) -> None:
    """Append inferred profiles to the store, stamped with the store time."""
    stamp = dt.datetime.now(dt.timezone.utc)
    profiles.filter(F.col("source") == "inferred").select(
        "user_id", "preferred_genres", F.lit(stamp).cast("timestamp").alias("stored_at")
    ).write.mode("append").parquet(layout.profiles)


def preferred_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_preferences(scaled_recommendations(spark, data_dir), catalog_frame(spark, data_dir))


def user_profiles_resolved(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Get or create every profile; inferred ones are stored once and never refreshed.

    The answer is written before the store is appended to, so it reflects
    the store as it was when the run started.
    """
    layout = layout or fresh_layout(spark, "serving")
    resolved = resolve_profiles(profile_store(spark, data_dir, layout),
                                scaled_recommendations(spark, data_dir), catalog_frame(spark, data_dir))
    result = materialize(resolved, "profiles_resolved")
    store_profiles(result, layout)
    return result


# ---------------------------------------------------------------- hybrid

def hybrid(batch: DataFrame, catalog: DataFrame, speed_scores: DataFrame, profiles: DataFrame,
           top_n: int = SCORING.top_n, alpha: float = SCORING.alpha,
           batch_range: tuple[float, float] = (SCORING.batch_lo, SCORING.batch_hi),
           speed_range: tuple[float, float] = (SCORING.speed_lo, SCORING.speed_hi)) -> DataFrame:
    """Re-rank every user's batch rows by their movie's live score and the user's genre taste.

    Without a live score a row keeps its batch rating as every score and a
    similarity of 1.  Scores are rounded half up to 6 places before ranking.
    """
    top_n = check_top_n(top_n)
    s = speed_scores.select("movie_id", F.col("average_rating").alias("s"))
    p = profiles.select("user_id", "preferred_genres")
    rows = usable_batch_rows(batch.select("user_id", "rank", "movie_id", "rating"), catalog) \
        .join(s, "movie_id", "left").join(p, "user_id", "left") \
        .withColumn("preferred_genres", F.coalesce("preferred_genres", F.array().cast("array<string>")))
    r = F.col("rating").cast("double")
    has_s = F.col("s").isNotNull()
    sim = genre_similarity(F.col("genres"), F.col("preferred_genres"))
    scored = rows.select(
        "user_id", F.col("rank").alias("batch_rank"), "preferred_genres", "movie_id", "title", "genres",
        r.alias("rating"),
        round_half_up(F.when(has_s, F.col("s")).otherwise(r), SCORE_PLACES).alias("average_rating"),
        round_half_up(F.when(has_s, blend(r, F.col("s"), alpha)).otherwise(r), SCORE_PLACES).alias("merge_score"),
        round_half_up(F.when(has_s, sim).otherwise(F.lit(1.0)), SCORE_PLACES).alias("similarity"),
        round_half_up(F.when(has_s, final_score(r, F.col("s"), sim, alpha, *batch_range, *speed_range))
                      .otherwise(r), SCORE_PLACES).alias("final_score"))
    ranked = rank_within(scored, ["user_id"], [F.col("final_score").desc(), F.col("batch_rank")])
    return ranked.filter(F.col("rank") <= top_n).select(
        "user_id", "rank", "preferred_genres", "movie_id", "title", "genres", "rating",
        "average_rating", "merge_score", "similarity", "final_score")


def serving_inputs(spark: SparkSession, data_dir: str, as_of, lookback_hours: float):
    batch = scaled_recommendations(spark, data_dir)
    catalog = catalog_frame(spark, data_dir)
    speed = speed_view_as_of(decoded_messages(spark, data_dir), to_epoch_ms(as_of), lookback_hours)
    return batch, catalog, latest_scores(speed)


def hybrid_recommendations(spark: SparkSession, data_dir: str, top_n: int = SCORING.top_n,
                           as_of=DEFAULT_AS_OF_MS, lookback_hours: float = SCORING.lookback_hours) -> DataFrame:
    """Hybrid recommendations for every user; read-only (profiles are resolved, not stored)."""
    batch, catalog, speed_scores = serving_inputs(spark, data_dir, as_of, lookback_hours)
    profiles = resolve_profiles(stored_profiles(spark, data_dir), batch, catalog)
    return hybrid(batch, catalog, speed_scores, profiles, top_n)


def single_user_recommendations(spark: SparkSession, data_dir: str, user_id: int = 13,
                                top_n: int = SCORING.top_n, as_of=DEFAULT_AS_OF_MS,
                                lookback_hours: float = SCORING.lookback_hours,
                                layout: Layout | None = None) -> DataFrame:
    """One user's request: their hybrid rows, storing an inferred profile on first use."""
    top_n = check_top_n(top_n)
    layout = layout or fresh_layout(spark, "serving")
    batch, catalog, speed_scores = serving_inputs(spark, data_dir, as_of, lookback_hours)
    mine = batch.filter(F.col("user_id") == F.lit(int(user_id)))
    stored = profile_store(spark, data_dir, layout).filter(F.col("user_id") == F.lit(int(user_id)))
    profile = resolve_profiles(stored, mine, catalog)
    answer = materialize(hybrid(mine, catalog, speed_scores, profile, top_n), "user_answer")
    if stored.limit(1).count() == 0:
        inferred = infer_preferences(mine, catalog)
        if inferred.limit(1).count() == 0:
            inferred = spark.createDataFrame([(int(user_id), [])], "user_id int, preferred_genres array<string>")
        store_profiles(inferred.withColumn("source", F.lit("inferred")), layout)
    return answer


# ---------------------------------------------------------------- trending and leaderboard

def trending(batch: DataFrame, catalog: DataFrame, speed_scores: DataFrame, top_n: int = SCORING.top_n,
             alpha: float = SCORING.alpha) -> DataFrame:
    """Movies both recommended and recently rated, by the raw blend of batch and live scores.

    The batch score of a movie is the one on the row of the greatest user id.
    """
    rows = batch.filter(F.col("movie_id").isNotNull() & (F.col("movie_id") != 0))
    per_movie = rows.groupBy("movie_id").agg(F.max_by("rating", "user_id").alias("r"))
    scored = per_movie.join(speed_scores.select("movie_id", F.col("average_rating").alias("s")), "movie_id") \
        .join(catalog, "movie_id") \
        .select("movie_id", "title", "genres",
                round_half_up(blend(F.col("r"), F.col("s"), alpha), SCORE_PLACES).alias("merge_score"))
    ranked = top_n_global(scored, top_n, [F.col("merge_score").desc(), F.col("movie_id")])
    return ranked.select("rank", "movie_id", "title", "genres", "merge_score")


def trending_movies(spark: SparkSession, data_dir: str, top_n: int = SCORING.top_n,
                    as_of=DEFAULT_AS_OF_MS, lookback_hours: float = SCORING.lookback_hours) -> DataFrame:
    batch, catalog, speed_scores = serving_inputs(spark, data_dir, as_of, lookback_hours)
    return trending(batch, catalog, speed_scores, top_n)


def leaderboard(speed: DataFrame, catalog: DataFrame, window_hours: int, top_n: int = SCORING.top_n) -> DataFrame:
    """Movies by twice the unweighted mean of their recent window means; movie id 0 is kept."""
    usable = speed.filter(F.col("movie_id").isNotNull() & F.col("average_rating").isNotNull())
    per_movie = usable.groupBy("movie_id").agg(
        round_half_up(F.avg("average_rating") * F.lit(2.0), SCORE_PLACES).alias("average_rating"))
    listed = per_movie.join(catalog, "movie_id")
    ranked = top_n_global(listed, top_n, [F.col("average_rating").desc(), F.col("movie_id")])
    return ranked.select("rank", "movie_id", "title", "genres", "average_rating",
                         F.lit(int(window_hours)).alias("window_hours"))


def _check_hours(window_hours) -> int:
    if window_hours is None or int(window_hours) < 0:
        raise ValueError(f"window_hours must be at least 0, got {window_hours!r}")
    return int(window_hours)


def speed_leaderboard(spark: SparkSession, data_dir: str, window_hours: int = 1, top_n: int = SCORING.top_n,
                      as_of=DEFAULT_AS_OF_MS) -> DataFrame:
    """Live leaderboard over windows ending within ``window_hours`` of ``as_of``."""
    hours = _check_hours(window_hours)
    speed = speed_view_as_of(decoded_messages(spark, data_dir), to_epoch_ms(as_of), hours)
    return leaderboard(speed, catalog_frame(spark, data_dir), hours, top_n)


def leaderboards(spark: SparkSession, data_dir: str, hours=LEADERBOARD_HOURS, top_n: int = SCORING.top_n,
                 as_of=DEFAULT_AS_OF_MS) -> DataFrame:
    """The leaderboard for several lookbacks at once.

    Successive windows with the same mean are counted, not listed one by one,
    and all lookbacks share one pass over them.
    """
    hours, top_n, as_of_ms = [_check_hours(h) for h in hours], check_top_n(top_n), to_epoch_ms(as_of)
    runs = window_runs(pane_totals(events_as_of(decoded_messages(spark, data_dir), as_of_ms, max(hours))))
    usable = runs.filter(F.col("movie_id").isNotNull() & F.col("average_rating").isNotNull())
    recent = usable.select("movie_id", "average_rating", F.inline(F.array(*[
        F.struct(F.lit(h).alias("window_hours"), recent_run_windows(as_of_ms, h).alias("n")) for h in hours]))).filter(F.col("n") > 0)
    mean = F.sum(F.col("average_rating") * F.col("n")) / F.sum("n")
    per_movie = recent.groupBy("movie_id", "window_hours").agg(round_half_up(mean * F.lit(2.0), SCORE_PLACES).alias("average_rating"))
    # With the filter on ranks, each task only passes on its own first rows.
    ranked = rank_within(per_movie.join(catalog_frame(spark, data_dir), "movie_id"), ["window_hours"],
                         [F.col("average_rating").desc(), F.col("movie_id")]).filter(F.col("rank") <= top_n)
    return ranked.select("rank", "movie_id", "title", "genres", "average_rating", "window_hours")


# ---------------------------------------------------------------- dashboard summaries

def genre_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Count trimmed, non-empty genre labels of the listed movies per group."""
    labels = rows.select(*by, F.explode("genres").alias("raw")).select(*by, clean_label(F.col("raw")).alias("genre"))
    return labels.filter(F.col("genre").isNotNull()).groupBy(*by, "genre").agg(F.count(F.lit(1)).alias("n"))


def score_series(rows: DataFrame, by: list[str], score: str) -> DataFrame:
    """Chart series: title and score per rank; a missing score is shown as 0."""
    return rows.select(*by, "rank", "title", F.coalesce(F.col(score), F.lit(0.0)).alias("value"))


def leaderboard_genre_distribution(spark: SparkSession, data_dir: str, hours=LEADERBOARD_HOURS,
                                   top_n: int = SCORING.top_n, as_of=DEFAULT_AS_OF_MS) -> DataFrame:
    return genre_counts(leaderboards(spark, data_dir, hours, top_n, as_of), ["window_hours"])


def leaderboard_score_series(spark: SparkSession, data_dir: str, hours=LEADERBOARD_HOURS,
                             top_n: int = SCORING.top_n, as_of=DEFAULT_AS_OF_MS) -> DataFrame:
    return score_series(leaderboards(spark, data_dir, hours, top_n, as_of), ["window_hours"], "average_rating")


def user_genre_distribution(spark: SparkSession, data_dir: str, top_n: int = DASHBOARD_TOP_N,
                            as_of=DEFAULT_AS_OF_MS) -> DataFrame:
    return genre_counts(hybrid_recommendations(spark, data_dir, top_n, as_of), ["user_id"])


def recommendation_score_series(spark: SparkSession, data_dir: str, top_n: int = DASHBOARD_TOP_N,
                                as_of=DEFAULT_AS_OF_MS) -> DataFrame:
    return score_series(hybrid_recommendations(spark, data_dir, top_n, as_of), ["user_id"], "final_score")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements for the default parameters: as_of 2025-07-01 00:00 UTC,
# 1-hour lookback, alpha 0.7, batch range [5, 9], speed range [3, 10].
# Literals are written as doubles (7e-1) so that both engines do the same
# floating-point arithmetic.

def round6(x: str) -> str:
    return f"floor(({x}) * 1e6 + 5e-1) / 1e6"


PROFILES_CTE = f"""
{RECOMMENDATIONS_CTE},
{CATALOG_CTE},
usable AS (
  SELECT b.user_id, b.rank, b.movie_id, b.rating, c.title, c.genres
  FROM batch b JOIN catalog c ON b.movie_id = c.movie_id WHERE b.movie_id <> 0
),
labels AS (
  SELECT user_id, rank, unnest(genres) AS genre, unnest(range(len(genres))) AS pos FROM usable
),
label_counts AS (
  SELECT user_id, genre, count(*) AS n, min(rank * 100000 + pos) AS first_seen
  FROM labels GROUP BY user_id, genre
),
top_labels AS (
  SELECT user_id, genre,
         row_number() OVER (PARTITION BY user_id ORDER BY n DESC, first_seen) AS g
  FROM label_counts
),
inferred AS (
  SELECT u.user_id,
         coalesce((SELECT list(t.genre ORDER BY t.g) FROM top_labels t WHERE t.user_id = u.user_id AND t.g <= 2),
                  CAST([] AS VARCHAR[])) AS preferred_genres
  FROM (SELECT DISTINCT user_id FROM batch) u
),
stored_ranked AS (
  SELECT TRY_CAST(user_id AS INTEGER) AS user_id, preferred_genres,
         row_number() OVER (PARTITION BY TRY_CAST(user_id AS INTEGER)
                            ORDER BY stored_at, array_to_string(preferred_genres, '|')) AS pick
  FROM user_profiles
),
stored AS (SELECT user_id, preferred_genres FROM stored_ranked WHERE pick = 1 AND user_id IS NOT NULL),
profiles AS (
  SELECT user_id, preferred_genres, 'stored' AS source FROM stored
  UNION ALL
  SELECT user_id, preferred_genres, 'inferred' AS source FROM inferred
  WHERE user_id NOT IN (SELECT user_id FROM stored)
)"""

PREFERRED_GENRES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM inferred"
USER_PROFILES_RESOLVED_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"


def hybrid_cte(top_n: int) -> str:
    """CTEs ending in ``hybrid``: every user's re-ranked batch rows, cut at ``top_n``."""
    return f"""
{PROFILES_CTE},
{latest_scores_cte(1)},
candidates AS (
  SELECT u.user_id, u.rank AS batch_rank, u.movie_id, u.title, u.genres, u.rating,
         l.average_rating AS s, coalesce(p.preferred_genres, CAST([] AS VARCHAR[])) AS prefs
  FROM usable u LEFT JOIN latest l ON u.movie_id = l.movie_id LEFT JOIN profiles p ON u.user_id = p.user_id
),
with_similarity AS (
  SELECT *, CASE WHEN len(genres) = 0 OR len(prefs) = 0 THEN 0e0
                 ELSE CAST(len(list_filter(genres, lambda g: list_contains(prefs, g))) AS DOUBLE) / len(genres)
            END AS sim
  FROM candidates
),
hybrid_scored AS (
  SELECT user_id, batch_rank, prefs AS preferred_genres, movie_id, title, genres, rating,
    {round6("CASE WHEN s IS NULL THEN rating ELSE s END")} AS average_rating,
    {round6("CASE WHEN s IS NULL THEN rating ELSE 7e-1 * rating + (1 - 7e-1) * s END")} AS merge_score,
    {round6("CASE WHEN s IS NULL THEN 1e0 ELSE sim END")} AS similarity,
    {round6("CASE WHEN s IS NULL THEN rating ELSE (7e-1 * ((rating - 5e0) / 4e0 * 1e1) + (1 - 7e-1) * ((s - 3e0) / 7e0 * 1e1)) * (1e0 + sim) END")}
      AS final_score
  FROM with_similarity
),
hybrid AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY final_score DESC, batch_rank) AS INTEGER)
           AS rank, preferred_genres, movie_id, title, genres, rating, average_rating, merge_score,
         similarity, final_score
  FROM hybrid_scored QUALIFY rank <= {int(top_n)}
)"""


HYBRID_RECOMMENDATIONS_SQL = f"WITH {hybrid_cte(10)} SELECT * FROM hybrid"
SINGLE_USER_RECOMMENDATIONS_SQL = f"WITH {hybrid_cte(10)} SELECT * FROM hybrid WHERE user_id = 13"
RECOMMENDATION_SCORE_SERIES_SQL = f"""
WITH {hybrid_cte(DASHBOARD_TOP_N)}
SELECT user_id, rank, title, coalesce(final_score, 0e0) AS value FROM hybrid"""

USER_GENRE_DISTRIBUTION_SQL = f"""
WITH {hybrid_cte(DASHBOARD_TOP_N)},
shown_labels AS (
  SELECT user_id, regexp_replace(unnest(genres), '{LABEL_TRIM_RE}', '', 'g') AS genre FROM hybrid
)
SELECT user_id, genre, count(*) AS n FROM shown_labels WHERE genre <> '' GROUP BY user_id, genre"""

TRENDING_MOVIES_SQL = f"""
WITH {RECOMMENDATIONS_CTE},
{CATALOG_CTE},
{latest_scores_cte(1)},
per_movie AS (
  SELECT movie_id, arg_max(rating, user_id) AS r FROM batch WHERE movie_id <> 0 GROUP BY movie_id
),
trending_scored AS (
  SELECT p.movie_id, c.title, c.genres, {round6("7e-1 * p.r + (1 - 7e-1) * l.average_rating")} AS merge_score
  FROM per_movie p JOIN latest l ON p.movie_id = l.movie_id JOIN catalog c ON p.movie_id = c.movie_id
)
SELECT CAST(row_number() OVER (ORDER BY merge_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, genres, merge_score
FROM trending_scored QUALIFY rank <= 10"""


def leaderboard_cte(hours: tuple[int, ...]) -> str:
    """CTEs ending in ``boards``: the top-10 leaderboard for each lookback in ``hours``."""
    parts = []
    for h in hours:
        parts.append(f"""
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, movie_id) AS INTEGER) AS rank,
           movie_id, title, genres, average_rating, {int(h)} AS window_hours
    FROM (
      SELECT s.movie_id, c.title, c.genres, {round6("avg(s.average_rating) * 2e0")} AS average_rating
      FROM stats s JOIN catalog c ON s.movie_id = c.movie_id
      WHERE s.average_rating IS NOT NULL
        AND s.window_end >= make_timestamp(({DEFAULT_AS_OF_MS} - {int(h) * 3_600_000}) * 1000)
      GROUP BY s.movie_id, c.title, c.genres
    ) QUALIFY rank <= 10
  )""")
    union = "\n  UNION ALL".join(parts)
    return f"""
{window_stats_cte(max(hours))},
{CATALOG_CTE},
boards AS ({union}
)"""


SPEED_LEADERBOARD_SQL = f"WITH {leaderboard_cte((1,))} SELECT * FROM boards"
LEADERBOARD_SCORE_SERIES_SQL = f"""
WITH {leaderboard_cte(LEADERBOARD_HOURS)}
SELECT window_hours, rank, title, coalesce(average_rating, 0e0) AS value FROM boards"""
LEADERBOARD_GENRE_DISTRIBUTION_SQL = f"""
WITH {leaderboard_cte(LEADERBOARD_HOURS)},
shown_labels AS (
  SELECT window_hours, regexp_replace(unnest(genres), '{LABEL_TRIM_RE}', '', 'g') AS genre FROM boards
)
SELECT window_hours, genre, count(*) AS n FROM shown_labels WHERE genre <> '' GROUP BY window_hours, genre"""
