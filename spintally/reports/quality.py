"""Data-quality audits for unmatched, duplicate, late and conflicting input records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.times import SECONDS_PER_DAY, listen_date, interval_seconds
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import lookup_join
from spintally.schemas import LISTENS
from spintally.workspace import materialize


def join_coverage(listens: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Count, per day, the listens that the KPI joins drop or fan out, and the resulting rows."""
    join_keys = listens.select(listen_date(), "track_id", "user_id")
    track_counts = songs.groupBy("track_id").agg(F.count("*").alias("track_rows"))
    user_counts = users.groupBy("user_id").agg(F.count("*").alias("user_rows"))
    with_track_counts = lookup_join(
        join_keys, track_counts, ["track_id"], "left", match_nulls=True
    )
    match_counts = lookup_join(
        with_track_counts,
        user_counts,
        ["user_id"],
        "left",
        match_nulls=True,
        skew_of=join_keys,
    )
    joined_rows = F.sum(F.coalesce(F.col("track_rows") * F.col("user_rows"), F.lit(0)))
    return match_counts.groupBy("listen_date").agg(
        F.count("*").alias("listens"),
        *_key_issue_counts("track"),
        *_key_issue_counts("user"),
        joined_rows.alias("joined_rows"),
    )


def _key_issue_counts(entity: str) -> list[Column]:
    is_null_key = F.col(f"{entity}_id").isNull()
    match_count = F.col(f"{entity}_rows")
    return [
        F.count_if(is_null_key).alias(f"null_{entity}"),
        F.count_if(~is_null_key & match_count.isNull()).alias(f"unknown_{entity}"),
        F.count_if(~is_null_key & (match_count > 1)).alias(f"repeated_{entity}"),
    ]


def track_id_repairs(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played track ids missing from the catalogue, with listen counts and repaired ids.

    Some devices pad ids, change their case or add a prefix such as `track:`, so the KPI joins drop
    those listens. `repaired_id` is null unless the normalized id matches exactly one track.
    """
    normalized_id = F.lower(F.substring_index(F.trim("track_id"), ":", -1)).alias(
        "bare_id"
    )
    catalogue_ids = filter_not_null(songs, "track_id").select("track_id").distinct()
    unique_match = F.when(F.count("*") == 1, F.min("track_id"))
    repairs = catalogue_ids.groupBy(normalized_id).agg(
        unique_match.alias("repaired_id")
    )
    return (
        filter_not_null(listens, "track_id")
        .groupBy("track_id")
        .agg(F.count("*").alias("listens"))
        .join(catalogue_ids, "track_id", "left_anti")
        .select("*", normalized_id)
        .join(repairs, "bare_id", "left")
        .select("track_id", "listens", "repaired_id")
    )


def key_conflicts(songs: DataFrame, users: DataFrame) -> DataFrame:
    """Return duplicate track and user ids, and the columns with conflicting values."""
    duplicate_tracks = _find_duplicate_keys(songs.drop("id"), "songs", "track_id")
    return duplicate_tracks.unionByName(_find_duplicate_keys(users, "users", "user_id"))


def _find_duplicate_keys(df: DataFrame, dataset: str, key_col: str) -> DataFrame:
    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    conflicting_cols = (
        F.when(has_conflict(name), name)
        for name in sorted(df.columns)
        if name != key_col
    )
    # Find duplicate keys first so that wide rows with unique keys skip two shuffles.
    duplicate_keys = (
        filter_not_null(df, key_col)
        .groupBy(key_col)
        .count()
        .filter(F.col("count") > 1)
        .select(key_col)
    )
    return (
        lookup_join(df, duplicate_keys, [key_col], "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(
            F.lit(dataset).alias("dataset"),
            F.col(key_col).cast("string").alias("key_value"),
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *conflicting_cols).alias("differing_columns"),
        )
    )


def upload_quality(listens: DataFrame) -> DataFrame:
    """Count incomplete, duplicate, late and future-dated rows per upload, and flag resent uploads.

    Each distinct listen is attributed to the first upload that contains it, and counts as seen
    before in later uploads. This needs only aggregations, however many uploads share a listen.
    """
    arrival_delay = F.col("arrived_at") - F.col("listen_time")
    is_incomplete = F.greatest(*(F.col(name).isNull() for name in LISTENS))
    upload_stats = materialize(
        listens.groupBy("upload_id")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.count("*").alias("row_count"),
            F.count_if(is_incomplete).alias("incomplete_rows"),
            F.count_if(arrival_delay > interval_seconds(SECONDS_PER_DAY)).alias(
                "late_rows"
            ),
            F.count_if(arrival_delay < interval_seconds(0)).alias("future_rows"),
        )
        .orderBy("first_arrival", "upload_id")
        .withColumn("turn", F.monotonically_increasing_id())
    )
    occurrence_counts = listens.groupBy("upload_id", *LISTENS).agg(
        F.count("*").alias("copies")
    )
    duplicate_counts = occurrence_counts.groupBy("upload_id").agg(
        F.sum(F.col("copies") - 1).alias("repeated_rows")
    )
    first_seen_counts = (
        lookup_join(
            occurrence_counts,
            upload_stats.select("upload_id", "turn"),
            ["upload_id"],
            skew_of=listens,
        )
        .groupBy(*LISTENS)
        .agg(*(F.min_by(name, "turn").alias(name) for name in ("upload_id", "copies")))
        .groupBy("upload_id")
        .agg(F.sum("copies").alias("novel_rows"))
    )
    seen_before_count = F.col("row_count") - F.coalesce("novel_rows", F.lit(0))
    return (
        upload_stats.join(duplicate_counts, "upload_id")
        .join(first_seen_counts, "upload_id", "left")
        .select(
            "upload_id",
            "first_arrival",
            "row_count",
            "incomplete_rows",
            "repeated_rows",
            seen_before_count.alias("seen_before_rows"),
            "late_rows",
            "future_rows",
            F.col("novel_rows").isNull().alias("resent"),
        )
    )
