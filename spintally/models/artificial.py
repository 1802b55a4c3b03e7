"""Score accounts for automated or looped listening that inflates the charts.

No labelled training data is available, so the score combines interpretable signals:

- `hours_per_day`: clock hours with a play, per active day. Round-the-clock activity suggests a bot.
- `plays_per_day`: plays per active day.
- `plays_per_track`: plays per distinct track. Looped playback repeats a small set of tracks.
- `overplayed_share`: fraction of active hours in which over two hours of music was started.
- `unregistered`: no account record, or plays before sign-up. A weak signal on its own.

Listens are deduplicated first, so re-uploading a file does not increase any score.
"""

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.dimensions import deduplicate_users, get_track_durations
from spintally.functions.times import SECONDS_PER_HOUR, listen_date, listen_hour
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import lookup_join
from spintally.schemas import LISTENS

SUSPICIOUS_THRESHOLD = 0.5

# Shrink scores towards zero for low-activity accounts; at this many plays the score is halved.
SHRINKAGE_PLAYS = 30

# Cap play duration so that one very long track cannot mark an hour as overplayed.
_MAX_PLAY_MS = 10 * 60 * 1000


class Signal(NamedTuple):
    """Scoring rule for a feature: rises linearly from 0 at `usual` to `weight` at `extreme`."""

    usual: float
    extreme: float
    weight: float


SIGNALS = {
    "hours_per_day": Signal(usual=8, extreme=18, weight=0.9),
    "plays_per_day": Signal(usual=100, extreme=500, weight=0.8),
    "plays_per_track": Signal(usual=8, extreme=30, weight=0.7),
    "overplayed_share": Signal(usual=0.1, extreme=0.6, weight=0.8),
    "unregistered": Signal(usual=0, extreme=1, weight=0.1),
}


def score_artificial_listening(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the signals, a `score` in [0, 1] and a `suspicious` flag per account with listens."""
    plays = filter_not_null(listens, *LISTENS).select(*LISTENS).distinct()
    track_counts = plays.groupBy("user_id").agg(
        F.count_distinct("track_id").alias("tracks")
    )
    registered_users = deduplicate_users(users).select(
        "user_id", "created_at", F.lit(True).alias("known")
    )
    played_before_sign_up = (F.col("first_day") < F.col("created_at")).eqNullSafe(True)
    features = (
        _compute_activity_features(plays, songs, listens)
        .join(track_counts, "user_id")
        .join(registered_users, "user_id", "left")
        .withColumn("plays_per_track", F.col("plays") / F.col("tracks"))
        .withColumn("unregistered", F.col("known").isNull() | played_before_sign_up)
    )
    organic_probability = reduce(
        mul, (1 - _signal_score(name, signal) for name, signal in SIGNALS.items())
    )
    score = (
        (1 - organic_probability) * F.col("plays") / (F.col("plays") + SHRINKAGE_PLAYS)
    )
    scored = features.select("user_id", "plays", *SIGNALS, score.alias("score"))
    return scored.withColumn("suspicious", F.col("score") >= SUSPICIOUS_THRESHOLD)


def _compute_activity_features(
    plays: DataFrame, songs: DataFrame, listens: DataFrame
) -> DataFrame:
    capped_duration_ms = F.least(
        F.coalesce("duration_ms", F.lit(0)), F.lit(_MAX_PLAY_MS)
    )
    is_overplayed = F.sum(capped_duration_ms) > 2 * SECONDS_PER_HOUR * 1000
    active_days = F.count_distinct("listen_date")
    return (
        lookup_join(
            plays, get_track_durations(songs), ["track_id"], "left", skew_of=listens
        )
        .groupBy("user_id", listen_date(), listen_hour())
        .agg(F.count("*").alias("plays"), is_overplayed.cast("int").alias("overplayed"))
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.min("listen_date").alias("first_day"),
            (F.count("*") / active_days).alias("hours_per_day"),
            (F.sum("plays") / active_days).alias("plays_per_day"),
            F.avg("overplayed").alias("overplayed_share"),
        )
    )


def _signal_score(name: str, signal: Signal) -> Column:
    normalized = (F.col(name).cast("double") - signal.usual) / (
        signal.extreme - signal.usual
    )
    return signal.weight * F.greatest(F.lit(0.0), F.least(F.lit(1.0), normalized))
