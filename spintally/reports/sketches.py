"""Approximate reports based on bounded-size sketches that are pre-aggregated map-side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.dimensions import get_track_genres
from spintally.functions.times import epoch_seconds, listen_date, week_start
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import lookup_join
from spintally.operators.merges import replace_by_key
from spintally.schemas import GENRE_KEY, LISTENS, Schema
from spintally.sinks.table import StoredTable, by_month

# 2**14 buckets (HLL) or hashes (theta) per sketch gives a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

HEAVY_HITTER_SHARE = 0.004
# The count error is at most 3.5 / MAX_ITEMS_TRACKED of a week's listens.
MAX_ITEMS_TRACKED = 10_000

DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the day's listens.
QUANTILE_ACCURACY = 2_000

_MERGE_BUCKETS = 256

_GENRE_SKETCH_SCHEMA: Schema = {
    "track_genre": "string",
    "listen_date": "date",
    "listens": "bigint",
    "listeners": "binary",
}


def store_genre_sketches(
    listens: DataFrame, songs: DataFrame, path: str
) -> StoredTable:
    """Upsert the listen count and a HyperLogLog sketch of listeners for each genre and day.

    `listens` must contain complete days. Stored sketches for other days are preserved.
    """
    plays = filter_not_null(listens, *LISTENS).select(
        "user_id", "track_id", listen_date()
    )
    sketches = (
        lookup_join(plays, get_track_genres(songs), ["track_id"])
        .groupBy("track_genre", "listen_date")
        .agg(
            F.count("*").alias("listens"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("listeners"),
        )
    )
    table = StoredTable(
        listens.sparkSession, path, _GENRE_SKETCH_SCHEMA, by_month("listen_date")
    )
    return table.merge(sketches, GENRE_KEY, replace_by_key)


def genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time unique listeners per genre from the daily sketches."""
    date = F.col("listen_date")
    periods = {"day": date, "week": week_start(date), "all": F.lit(None).cast("date")}
    period_rows = F.explode(
        F.map_from_arrays(F.lit(list(periods)), F.array(*periods.values()))
    )
    return (
        sketches.select("*", period_rows.alias("period", "start"))
        .groupBy("track_genre", "period", "start")
        .agg(
            F.coalesce("start", F.min(date)).alias("period_start"),
            F.sum("listens").alias("listens"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"),
        )
        .drop("start")
    )


def heavy_tracks(
    listens: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the tracks estimated to account for at least `min_share` of their week's listens."""
    max_items = F.lit(MAX_ITEMS_TRACKED)
    top_k = F.lit(int(1 / min_share) + 1)
    sketch = F.call_function("approx_top_k_accumulate", F.col("track_id"), max_items)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("summary"), max_items)
    frequent_tracks = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        filter_not_null(listens, "track_id", "listen_time")
        .withColumn("relay", _merge_bucket())
        .groupBy(week_start(F.col("listen_time")).alias("week_start"), "relay")
        .agg(sketch.alias("summary"), F.count("*").alias("listens"))
        .groupBy("week_start")
        .agg(frequent_tracks.alias("frequent"), F.sum("listens").alias("week_listens"))
        .select(
            "week_start",
            F.inline("frequent").alias("track_id", "listens"),
            "week_listens",
        )
        .filter(F.col("listens") >= min_share * F.col("week_listens"))
    )


def arrival_delays(listens: DataFrame) -> DataFrame:
    """Compute the min, max and approximate percentile delays in seconds for each arrival date."""
    delay = epoch_seconds(F.col("arrived_at")) - epoch_seconds(F.col("listen_time"))
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(listens, "listen_time")
        .groupBy(F.to_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("listens"),
            F.min(delay).alias("min_delay"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def genre_audience_overlap(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Estimate the shared listeners of each genre pair, using one theta sketch per genre.

    The self-join only covers genres, a small fixed set, and each output row needs two sketches.
    """
    plays = filter_not_null(listens, "user_id", "track_id").select(
        "user_id", "track_id"
    )
    sketches = (
        lookup_join(plays, get_track_genres(songs), ["track_id"])
        .withColumn("relay", _merge_bucket())
        .groupBy("track_genre", "relay")
        .agg(F.theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("audience"))
        .groupBy("track_genre")
        .agg(F.theta_union_agg("audience", HLL_LG_CONFIG_K).alias("audience"))
    )
    left_df = sketches.toDF("genre_a", "a")
    right_df = sketches.toDF("genre_b", "b")
    pairs = left_df.join(right_df, F.col("genre_a") < F.col("genre_b"))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", HLL_LG_CONFIG_K))
    shared = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "genre_a",
        "genre_b",
        shared.alias("shared_listeners"),
        (shared / union_size).alias("overlap"),
    )


def _merge_bucket() -> Column:
    """Return the bucket for a two-stage sketch merge, so no task receives every partial sketch."""
    return F.spark_partition_id() % _MERGE_BUCKETS
