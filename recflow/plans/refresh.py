"""The whole lambda loop in one run: stream, archive, retrain, serve."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from recflow.config import DEFAULT_AS_OF_MS, SCORING
from recflow.functions.time import to_epoch_ms
from recflow.operators.windows import recent_windows
from recflow.plans.activity import latest_scores
from recflow.plans.layout import Layout
from recflow.plans.serving import hybrid, resolve_profiles
from recflow.plans.training import build_batch_view
from recflow.sources import snapshots
from recflow.sources.catalog import build_catalog
from recflow.sources.history import clean_ratings, read_history, read_seed, union_history, write_seed
from recflow.streaming.archive import start_archive
from recflow.streaming.speed import speed_store, start_speed_view

log = logging.getLogger("recflow.refresh")


def run_streams_once(messages: DataFrame, layout: Layout) -> None:
    """Run the archive and the speed view over everything the topic holds now, then stop."""
    archive = start_archive(messages, layout.archive, layout.checkpoint("archive"), available_now=True)
    speed = start_speed_view(messages, speed_store(layout.speed_upserts), layout.checkpoint("speed"),
                             available_now=True)
    for query in (archive, speed):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def refresh(messages: DataFrame, seed: DataFrame, catalog_listing: DataFrame, stored_profiles: DataFrame,
            layout: Layout, as_of=DEFAULT_AS_OF_MS, lookback_hours: float = SCORING.lookback_hours,
            top_n: int = SCORING.top_n) -> DataFrame:
    """Seed the history, stream the topic, retrain the batch view and serve hybrid recommendations.

    ``messages`` is the topic as a streaming DataFrame; the other inputs
    are tables.  Returns the hybrid recommendations of every user, served
    from the freshly published batch view and the streamed speed view.
    """
    spark = messages.sparkSession
    write_seed(seed, layout.seed)
    run_streams_once(messages, layout)
    history = union_history(read_seed(spark, layout.seed), read_history(spark, layout.archive))
    batch, _model = build_batch_view(clean_ratings(history), layout)
    snapshots.publish(build_catalog(catalog_listing), layout.catalog)
    catalog = snapshots.read_latest(spark, layout.catalog)
    speed = recent_windows(speed_store(layout.speed_upserts).current(spark), to_epoch_ms(as_of), lookback_hours)
    profiles = resolve_profiles(stored_profiles, batch, catalog)
    return hybrid(batch, catalog, latest_scores(speed), profiles, top_n)
