"""Catalogue reports: listen-weighted audio features by genre, and artist collaborations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.dimensions import get_first_listings
from spintally.functions.labels import credited_artists
from spintally.functions.parsing import is_finite
from spintally.functions.times import listen_hour
from spintally.operators.filters import filter_not_null
from spintally.operators.graphs import connected_components
from spintally.operators.joins import lookup_join
from spintally.operators.ranking import weighted_median
from spintally.workspace import materialize

_AVERAGED_FEATURES = ("energy", "danceability", "valence")


def genre_audio_profile(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate audio features by genre and hour of day, weighted by listen count."""
    group_cols = ["track_genre", "listen_hour"]
    audio_features = get_first_listings(
        songs, "track_genre", *_AVERAGED_FEATURES, "tempo", "explicit"
    )
    hourly_listens = materialize(
        filter_not_null(listens, "track_id", "listen_time")
        .groupBy("track_id", listen_hour())
        .agg(F.count("*").alias("listens"))
        .join(filter_not_null(audio_features, "track_genre"), "track_id")
        .drop("track_id")
    )
    means = hourly_listens.groupBy(*group_cols).agg(
        F.sum("listens").alias("listens"),
        *(
            _listen_weighted_mean(F.col(name)).alias(f"avg_{name}")
            for name in _AVERAGED_FEATURES
        ),
        _listen_weighted_mean(F.col("explicit").cast("double")).alias("explicit_share"),
    )
    valid_tempo_rows = hourly_listens.filter(
        is_finite(F.col("tempo")) & (F.col("tempo") > 0)
    )
    medians = weighted_median(
        valid_tempo_rows, group_cols, "tempo", "listens", "median_tempo"
    )
    return means.join(medians, group_cols, "left").select(
        *group_cols,
        "listens",
        *(f"avg_{name}" for name in _AVERAGED_FEATURES),
        "median_tempo",
        "explicit_share",
    )


def _listen_weighted_mean(value: Column) -> Column:
    weight = F.when(is_finite(value), F.col("listens"))
    return F.sum(weight * value) / F.sum(weight)


def collaboration_groups(songs: DataFrame) -> DataFrame:
    """Group artists into connected components by shared credits and count direct collaborators."""
    songs_by_credit = songs.groupBy(
        F.sort_array(credited_artists(F.col("artists"))).alias("names")
    )
    artist_credits = materialize(
        songs_by_credit.agg(F.min("id").alias("credit")).select(
            "credit",
            F.size("names").alias("credit_size"),
            F.get("names", 0).alias("first_name"),
            F.explode("names").alias("artist"),
        )
    )
    # Linking each artist to the credit's first artist gives the same components as all-pairs edges.
    edges = artist_credits.select(
        F.col("artist").alias("source"), F.col("first_name").alias("target")
    )
    components = materialize(connected_components(edges).toDF("artist", "group_name"))
    component_sizes = components.groupBy("group_name").agg(
        F.count("*").alias("group_size")
    )
    return (
        lookup_join(components, component_sizes, ["group_name"])
        .join(_count_collaborators(artist_credits), "artist")
        .select("artist", "group_name", "group_size", "collaborators")
    )


def _count_collaborators(artist_credits: DataFrame) -> DataFrame:
    """Count each artist's distinct direct collaborators.

    The count is the size of the artist's largest credit minus one, plus collaborators found only
    in other credits. A credit with many artists is a hot key, so its self-join is spread across
    many tasks.
    """
    largest_credits = artist_credits.groupBy("artist").agg(
        F.max(F.struct("credit_size", "credit")).alias("largest")
    )
    partners = artist_credits.select("credit", F.col("artist").alias("partner"))
    other_credits = lookup_join(artist_credits, largest_credits, ["artist"]).filter(
        F.col("credit") != F.col("largest.credit")
    )
    extra_counts = (
        lookup_join(other_credits, partners, ["credit"], skew_of=artist_credits)
        .select("artist", "largest.credit", "partner")
        .distinct()
        .join(partners, ["credit", "partner"], "left_anti")
        .select("artist", F.lit(1).alias("met"))
    )
    base_counts = largest_credits.select(
        "artist", (F.col("largest.credit_size") - 1).alias("met")
    )
    return (
        base_counts.union(extra_counts)
        .groupBy("artist")
        .agg(F.sum("met").alias("collaborators"))
    )
