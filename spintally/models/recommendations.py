"""Recommend unheard tracks to each user based on what similar users play.

ALS matrix factorisation of the user-track interactions produces a latent vector per user, and
k-means clusters the vectors into segments. A track's score is the fraction of the segment that has
heard it, shrunk towards the global fraction for small segments. Each segment has a single ranking
and each user gets exactly its top unheard tracks, which avoids scoring every user-track pair.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.functions.times import timestamp_literal
from spintally.operators.filters import deduplicate_and_sort, filter_not_null
from spintally.operators.joins import lookup_join
from spintally.operators.numbering import add_row_index
from spintally.operators.ranking import add_running_total, top_n_by_row_number
from spintally.operators.skew import HotKeyDetector
from spintally.workspace import use_compression_and_small_tasks, materialize

LATENT_FACTORS = 16
SEED = 7

# Segment size at which the segment's listen rate and the global prior have equal weight.
SHRINKAGE_USERS = 30

# The segment count scales as the user count to this power; segment size absorbs the rest.
_SEGMENT_GROWTH = 0.44

# ALS partitions the interactions into a square grid of user and item blocks.
_PAIRS_PER_CELL = 50_000
_MAX_PAIRS_PER_BLOCK = 10_000_000

_TIE_BUCKETS = 64
_CHART_RENAMES = {"position": "charted"}


def recommend_tracks(
    listens: DataFrame, cutoff_time: str, places: int = 10, max_iter: int = 5
) -> DataFrame:
    """Recommend tracks not heard before `cutoff_time` to each user with listens before then.

    `max_iter` is the number of ALS iterations.
    """
    history = listens.filter(
        F.col("listen_time") < timestamp_literal(cutoff_time)
    ).select("track_id", "user_id")
    with use_compression_and_small_tasks(listens.sparkSession):
        interactions = materialize(
            deduplicate_and_sort(filter_not_null(history, "user_id", "track_id"))
        )
        # ALS requires 32-bit ids; contiguous indices fit up to two billion users.
        users = materialize(
            add_row_index(interactions.select("user_id").distinct(), "user")
        )
        tracks = materialize(
            add_row_index(interactions.select("track_id").distinct(), "item")
        )
        hot_keys = HotKeyDetector(interactions, ["user_id"], ["track_id"])
        with_item_index = lookup_join(
            interactions, tracks, ["track_id"], skew_of=hot_keys
        ).drop("track_id")
        user_items = lookup_join(
            with_item_index, users, ["user_id"], skew_of=hot_keys
        ).sortWithinPartitions("user", "item")
        user_items = materialize(user_items)
        user_segments = materialize(fit_taste_segments(user_items, max_iter))
        interactions = lookup_join(user_items, user_segments, ["user"]).drop("user")
        interactions = materialize(
            interactions.sortWithinPartitions("segment", "user_id")
        )
        return select_top_unheard_tracks(
            interactions,
            score_tracks_by_segment(interactions, tracks, places),
            places,
            "item",
        )


def fit_taste_segments(user_items: DataFrame, max_iter: int) -> DataFrame:
    """Assign each user a `segment`, learned from distinct pairs of `user` and `item` indices."""
    num_pairs = user_items.count()
    if num_pairs == 0:
        return user_items.select("user", F.lit(0).alias("segment"))
    ratings = user_items.withColumn("rating", F.lit(1))
    als = ALS(
        rank=LATENT_FACTORS, implicitPrefs=True, alpha=10, regParam=0.1, seed=SEED
    )
    num_cores = user_items.sparkSession.sparkContext.defaultParallelism
    als.setMaxIter(max_iter).setNumBlocks(choose_num_blocks(num_pairs, num_cores))
    user_factors = materialize(als.fit(ratings).userFactors)
    vectors = user_factors.select("id", array_to_vector("features")).toDF(
        "user", "factors"
    )
    normalised = Normalizer(inputCol="factors", outputCol="features").transform(vectors)
    num_segments = max(round(user_factors.count() ** _SEGMENT_GROWTH), 2)
    # Unlike the default solver, the row solver handles fewer users than segments.
    k_means = KMeans(
        k=num_segments, initMode="random", maxIter=8, solver="row", seed=SEED
    )
    segments = k_means.fit(normalised).setPredictionCol("segment").transform(normalised)
    return segments.select("user", "segment")


def choose_num_blocks(num_pairs: int, num_cores: int) -> int:
    """Choose the ALS block count, capped at `num_cores` unless a block would not fit in a task.

    Each iteration sends a factor to every block that needs it, so more blocks mean more shuffle.
    """
    max_blocks = max(num_cores, math.ceil(num_pairs / _MAX_PAIRS_PER_BLOCK))
    return min(math.isqrt(num_pairs // _PAIRS_PER_CELL) + 1, max_blocks)


def score_tracks_by_segment(
    interactions: DataFrame, tracks: DataFrame, places: int
) -> DataFrame:
    """Compute the `score` of every candidate track in each `segment`.

    Candidates are the top-scoring tracks among those the segment has heard and the globally most
    popular, limited to the number its most active user could need. `tracks` maps each `item` in
    `interactions` to its `track_id`.
    """
    by_segment = _compute_candidate_depths(interactions, places).groupBy("segment")
    segments = materialize(
        by_segment.agg(F.count("*").alias("users"), F.max("depth").alias("top"))
    )
    (total_users,) = segments.agg(F.sum("users")).first()
    listener_counts = (
        interactions.groupBy("item")
        .agg(F.count("*").alias("total"))
        .join(tracks, "item")
    )
    global_ranking = materialize(
        _rank_tracks(
            materialize(listener_counts.withColumn("all", F.lit(1))), "all", "total"
        )
    )
    segment_positions = segments.select("segment", _explode_positions("top"))
    fallback_items = lookup_join(
        segment_positions, global_ranking, ["position"]
    ).select("segment", "item")
    candidates = materialize(
        interactions.unionByName(fallback_items, allowMissingColumns=True)
        .groupBy("segment", "item")
        .agg(F.count("user_id").alias("listeners"))
    )
    prior_listeners = SHRINKAGE_USERS * F.col("total") / (total_users or 1)
    score = (F.col("listeners") + prior_listeners) / (F.col("users") + SHRINKAGE_USERS)
    scored = lookup_join(
        candidates.join(global_ranking, "item"),
        segments,
        ["segment"],
        skew_of=candidates,
    )
    scored = materialize(scored.select("segment", "top", "item", score.alias("score")))
    return (
        _filter_top_ranked(scored)
        .join(tracks, "item")
        .select("segment", "item", "track_id", "score")
    )


def select_top_unheard_tracks(
    interactions: DataFrame, scores: DataFrame, places: int, track_col: str = "track_id"
) -> DataFrame:
    """Return each user's top `places` tracks by segment score, excluding their `interactions`.

    For a user who has heard n tracks, only the top n + `places` positions need checking.
    `track_col` is the join key that identifies a track in both DataFrames.
    """
    ranking = materialize(_rank_tracks(materialize(scores), "segment", "score"))
    track_positions = ranking.select("segment", track_col, "position")
    heard_positions = lookup_join(
        interactions, track_positions, ["segment", track_col]
    ).select("user_id", "position")
    candidates = _compute_candidate_depths(interactions, places).select(
        "user_id", "segment", _explode_positions("depth")
    )
    unheard = candidates.join(
        heard_positions, ["user_id", "position"], "left_anti"
    ).withColumnsRenamed(_CHART_RENAMES)
    top_unheard = top_n_by_row_number(unheard, ["user_id"], ["charted"], places)
    recommendations = lookup_join(
        top_unheard, ranking.withColumnsRenamed(_CHART_RENAMES), ["segment", "charted"]
    )
    return recommendations.select("user_id", "position", "track_id", "score")


def _filter_top_ranked(scored: DataFrame) -> DataFrame:
    """Keep the `top` rows of each `segment` by `score`, including ties."""
    score_window = Window.partitionBy("segment").orderBy(F.desc("score"))
    score_counts = scored.groupBy("segment", "top", "score").count()
    score_counts = score_counts.withColumn(
        "ahead", F.sum("count").over(score_window) - F.col("count")
    )
    thresholds = (
        score_counts.filter("ahead < top")
        .groupBy("segment")
        .agg(F.min("score").alias("floor"))
    )
    return lookup_join(scored, materialize(thresholds), ["segment"]).filter(
        "score >= floor"
    )


def _compute_candidate_depths(interactions: DataFrame, places: int) -> DataFrame:
    return interactions.groupBy("user_id", "segment").agg(
        (F.count("*") + places).alias("depth")
    )


def _explode_positions(depth_col: str) -> Column:
    return F.explode(F.sequence(F.lit(1), depth_col)).alias("position")


def _rank_tracks(tracks: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Add each track's `position` in its group by descending score, breaking ties by track hash.

    Most tracks in a ranking are tied, so the hash spreads them across tasks to avoid skew.
    """
    bucket = F.struct(
        -F.col(score_col), F.pmod(F.hash("track_id"), F.lit(_TIE_BUCKETS))
    )
    ranked = add_running_total(tracks, [group_col], bucket, "track_id", F.lit(1))
    return ranked.withColumnRenamed("running_total", "position").drop("group_total")
