"""Default parameters of the recommender, gathered in one place.

Every job takes them as keyword arguments, so that they can be tuned per run.
"""

from __future__ import annotations

from dataclasses import dataclass

# The instant the serving queries are answered for: 2025-07-01 00:00:00 UTC.
DEFAULT_AS_OF_MS = 1751328000000


@dataclass(frozen=True)
class SpeedWindow:
    """Sliding event-time windows of the speed layer."""
    size: str = "30 minutes"
    slide: str = "30 seconds"
    size_ms: int = 30 * 60 * 1000
    slide_ms: int = 30 * 1000


@dataclass(frozen=True)
class Training:
    """Sampling, holdout split and ALS settings of the batch layer."""
    sample_fraction: float = 0.1
    sample_seed: int = 42
    split_ratio: float = 0.8
    split_seed: int = 7
    rank: int = 10
    max_iter: int = 2
    reg_param: float = 0.1
    nonnegative: bool = True
    als_seed: int = 42
    top_k: int = 5


@dataclass(frozen=True)
class Scoring:
    """Blend weights and the fixed ranges used to normalise serving scores."""
    alpha: float = 0.7
    batch_lo: float = 5.0
    batch_hi: float = 9.0
    speed_lo: float = 3.0
    speed_hi: float = 10.0
    lookback_hours: int = 1
    top_n: int = 10


SPEED = SpeedWindow()
TRAINING = Training()
SCORING = Scoring()

# Dashboard settings: the hybrid list is cut at 12, the leaderboard at 10,
# and the leaderboard is shown for one hour, one day and one week.
DASHBOARD_TOP_N = 12
LEADERBOARD_HOURS = (1, 24, 168)
