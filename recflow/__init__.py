"""recflow: a movie-rating analytics engine on Spark.

The package rebuilds a lambda-architecture recommender as DataFrame jobs:

* ``sources``   - typed readers for rating history, rating messages, CSV
  ratings, the movie catalog, stored factors and profiles; snapshot and
  commit-log folders for published views.
* ``functions`` - column expressions (JSON decode/encode, epoch time,
  rounding, score normalisation, genre similarity).
* ``operators`` - reusable DataFrame operators (sliding-window statistics,
  hash sampling, skew-safe per-group selection, blocked top-k scoring).
* ``plans``     - the batch jobs: ingest, training, serving and reports.
* ``streaming`` - Structured Streaming jobs for the archive and the speed
  view, with idempotent per-batch upserts.
"""

__version__ = "0.1.0"
