"""Hourly KPIs.

Listens are inner-joined to songs and users with null-safe equality, so a listen is counted once
per matching (song row, user row) pair and is dropped if either has no match. Age group counts are
multiplied by the number of user rows again, so a user with two rows is counted four times there.
Join fan-out is represented as a weight instead of duplicate rows. `scope` lists additional key
columns, present in all inputs, used to aggregate each delivery separately.

The computation has three stages, which streaming jobs reuse: hourly counts, hourly sums, and KPIs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.functions.labels import AGE_GROUPS, age_group
from spintally.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    time_bucket_start,
)
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import (
    COLOCATION_KEYS,
    colocate_join,
    is_key_colocated,
    lookup_join,
)
from spintally.operators.ranking import most_frequent_with_count
from spintally.operators.skew import HotKeyDetector
from spintally.schemas import HOUR_KEY, HOURLY_KPIS, Schema
from spintally.workspace import materialize

# `hour` is hours since the Unix epoch. `subject` is the name of the source column of `value`.
HOURLY_COUNTS_SCHEMA: Schema = {
    "hour": "bigint",
    "subject": "string",
    "value": "string",
    "listens": "bigint",
}

_ADDITIVE_COLUMNS = ("unique_listeners", "user_listens", "tracks", "track_listens")

HOURLY_SUMS_SCHEMA: Schema = {
    "hour": "bigint",
    **dict.fromkeys(_ADDITIVE_COLUMNS, "bigint"),
    "top_artist": "string",
    "listen_counts": "bigint",
    "top_age": "string",
    "age_listens": "bigint",
}


def hourly_kpis(
    listens: DataFrame, songs: DataFrame, users: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute hourly listeners, top artist, listens per user, track diversity and top age group."""
    artist_codes = _encode_artists(songs)
    encoded_songs = lookup_join(
        songs.select(*scope, "track_id", "artists"), artist_codes, ["artists"], "left"
    )
    counts = compute_hourly_counts(
        listens, encoded_songs.withColumn("artists", F.col("code")), users, scope
    )
    sums = hour_sums(counts, scope).join(
        artist_codes, F.col("top_artist") == F.col("code")
    )
    return compute_hourly_kpis_from_sums(
        sums.withColumn("top_artist", F.col("artists")), scope
    )


def compute_hourly_counts(
    listens: DataFrame, songs: DataFrame, users: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count hourly listens per user, track, `artists` value and age group in a single scan.

    The joins colocate listens first by track and then by user. IDs that need no further
    deduplication are set to null after each join and aggregated into a shared row, whose `values`
    column holds the number of distinct IDs it represents.
    """
    bucketed = _bucket_listens_by_hour(listens, scope)
    user_key = [*scope, "user_id"]
    track_key = [*scope, "track_id"]
    hot_keys = HotKeyDetector(bucketed, user_key, track_key)
    window = Window.partitionBy(*COLOCATION_KEYS).orderBy("hour")
    is_first_in_hour, is_last_in_hour = (
        ~F.col("hour").eqNullSafe(fn("hour").over(window)) for fn in (F.lag, F.lead)
    )

    with_songs = colocate_join(
        bucketed, _count_artist_listings(songs, scope), track_key, hot_keys
    )
    is_single_listen = (
        is_key_colocated()
        & F.col("track_id").isNotNull()
        & is_first_in_hour
        & is_last_in_hour
    )
    with_songs = with_songs.withColumn("heard_once", is_single_listen).drop(
        *COLOCATION_KEYS
    )
    with_songs = with_songs.withColumn(
        "track_id", F.when(~F.col("heard_once"), F.col("track_id"))
    )

    with_users = colocate_join(
        with_songs, _count_user_age_groups(users, scope), user_key, hot_keys
    )
    is_user_colocated = is_key_colocated() & F.col("user_id").isNotNull()
    with_users = with_users.withColumn(
        "tunes_in", F.when(is_user_colocated, is_first_in_hour)
    )
    with_users = with_users.withColumn(
        "user_id", F.when(~is_user_colocated, F.col("user_id"))
    )

    subject = F.col("subject")
    is_first_occurrence = F.when(subject == "user_id", F.col("tunes_in")).when(
        (subject == "track_id") & F.col("heard_once"), F.col("is_first_group")
    )
    unpivoted = _unpivot_by_subject(
        _with_weight(with_users), [*scope, "tunes_in", "heard_once", "is_first_group"]
    )
    return (
        unpivoted.filter(F.col("value").isNotNull() | is_first_occurrence.isNotNull())
        .groupBy(*scope, "hour", "subject", "value")
        .agg(
            F.sum("listens").alias("listens"),
            F.coalesce(F.sum(is_first_occurrence.cast("int")), F.lit(1)).alias(
                "values"
            ),
        )
    )


def hour_sums(tallies: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `compute_hourly_counts` into `HOURLY_SUMS_SCHEMA` rows."""
    listens, value = F.col("listens"), F.col("value")
    is_user, is_track, is_artist, is_age_group = (
        F.col("subject") == name
        for name in ("user_id", "track_id", "artists", "age_group")
    )
    return tallies.groupBy(*scope, "hour").agg(
        F.sum(F.when(is_user, F.col("values")).otherwise(0)).alias("unique_listeners"),
        F.sum(F.when(is_user, listens)).alias("user_listens"),
        F.sum(F.when(is_track, F.col("values")).otherwise(0)).alias("tracks"),
        F.sum(F.when(is_track, listens)).alias("track_listens"),
        *most_frequent_with_count(
            F.when(is_artist, value), listens, "top_artist", "listen_counts"
        ),
        *most_frequent_with_count(
            F.when(is_age_group, value), listens, "top_age", "age_listens"
        ),
    )


def cluster_listens_by_track(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich listens for `single_tallies` and sort them within partitions for better compression."""
    bucketed = _bucket_listens_by_hour(listens, ())
    hot_keys = HotKeyDetector(bucketed, ["user_id"], ["track_id"])
    with_users = lookup_join(
        bucketed,
        _count_user_age_groups(users, ()),
        ["user_id"],
        match_nulls=True,
        skew_of=hot_keys,
    )
    weighted = _with_weight(
        colocate_join(
            with_users, _count_artist_listings(songs, ()), ["track_id"], hot_keys
        )
    )
    sort_cols = ["artists", "track_id", "hour"]
    projected = weighted.select(*sort_cols, "user_id", "age_group", "weight", "records")
    return projected.sortWithinPartitions(sort_cols)


def single_tallies(weighted: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Unpivot `cluster_listens_by_track` output into unaggregated `HOURLY_COUNTS_SCHEMA` rows.

    Columns listed in `kept` are passed through.
    """
    return filter_not_null(_unpivot_by_subject(weighted, kept), "value").select(
        *kept, *HOURLY_COUNTS_SCHEMA
    )


def compute_batch_sums(weighted: DataFrame, updated_sums: DataFrame) -> DataFrame:
    """Compute the `HOURLY_SUMS_SCHEMA` increments for a batch from `cluster_listens_by_track`.

    `updated_sums` is the result of `hour_sums` on the running totals that the batch changed,
    with `values` counting only previously unseen values.
    """
    id_cols = {"user_listens": F.col("user_id"), "track_listens": F.col("track_id")}
    agg_exprs = (
        F.sum(F.when(id_cols[name].isNotNull(), F.col("weight"))).alias(name)
        for name in id_cols
    )
    increments = weighted.groupBy("hour").agg(*agg_exprs)
    return fold_hour_sums(
        updated_sums.drop(*id_cols).unionByName(increments, allowMissingColumns=True)
    )


def fold_hour_sums(sums: DataFrame) -> DataFrame:
    """Merge the sums of successive batches into one `HOURLY_SUMS_SCHEMA` row per hour."""
    return sums.groupBy("hour").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        *most_frequent_with_count(
            F.col("top_artist"), F.col("listen_counts"), "top_artist", "listen_counts"
        ),
        *most_frequent_with_count(
            F.col("top_age"), F.col("age_listens"), "top_age", "age_listens"
        ),
    )


def compute_hourly_kpis_from_sums(
    sums: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the hourly KPIs from `HOURLY_SUMS_SCHEMA` rows.

    Hours where `user_id` or `artists` is null for every listen are dropped. Ties go to the first
    `artists` value in code point order and to the youngest age group, even if all groups are empty.
    """
    valid_sums = filter_not_null(sums, "top_artist").filter(
        F.col("unique_listeners") > 0
    )
    kpis = {
        "avg_sessions_per_user": F.col("user_listens") / F.col("unique_listeners"),
        "diversity_index": F.col("tracks") / F.col("track_listens"),
        "most_engaged_age_group": F.coalesce("top_age", F.lit(min(AGE_GROUPS))),
    }
    return with_date_and_hour(valid_sums).withColumns(kpis).select(*scope, *HOURLY_KPIS)


def count_streams_by_age_group(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the hourly stream count and `share` for each of the six age groups.

    These are the counts that determine `most_engaged_age_group`.
    """

    def count_streams_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight") * F.col("records")).otherwise(0))

    group = F.col("age_group")
    counts = (
        _build_weighted_listens(listens, songs, users, ())
        .groupBy("hour")
        .agg(
            count_streams_if(group.isNotNull()).alias("all_ages"),
            *(count_streams_if(group == label).alias(label) for label in AGE_GROUPS),
        )
    )
    return (
        with_date_and_hour(counts)
        .unpivot([*HOUR_KEY, "all_ages"], list(AGE_GROUPS), "age_group", "stream_count")
        .withColumn("share", F.try_divide("stream_count", "all_ages"))
        .drop("all_ages")
    )


def hour_start() -> Column:
    """Return the start timestamp of the `hour` bucket."""
    return time_bucket_start(F.col("hour"), SECONDS_PER_HOUR)


def with_date_and_hour(df: DataFrame) -> DataFrame:
    """Add `listen_date` and `listen_hour` columns derived from the `hour` bucket."""
    start = hour_start()
    return df.withColumns(
        {"listen_date": F.to_date(start), "listen_hour": F.hour(start)}
    )


def _build_weighted_listens(
    listens: DataFrame, songs: DataFrame, users: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return one row per listen, `artists` value and age group.

    Each row includes its `weight` and the user's row count in `records`.
    """
    bucketed = _bucket_listens_by_hour(listens, scope)
    user_key = [*scope, "user_id"]
    track_key = [*scope, "track_id"]
    hot_keys = HotKeyDetector(bucketed, user_key, track_key)
    with_users = lookup_join(
        bucketed,
        _count_user_age_groups(users, scope),
        user_key,
        match_nulls=True,
        skew_of=hot_keys,
    )
    return _with_weight(
        lookup_join(
            with_users,
            _count_artist_listings(songs, scope),
            track_key,
            match_nulls=True,
            skew_of=hot_keys,
        )
    )


def _bucket_listens_by_hour(listens: DataFrame, scope: Sequence[str]) -> DataFrame:
    hour = time_bucket_index(F.col("listen_time"), SECONDS_PER_HOUR).alias("hour")
    return filter_not_null(listens, "listen_time").select(
        *scope, hour, "user_id", "track_id"
    )


def _count_artist_listings(songs: DataFrame, scope: Sequence[str]) -> DataFrame:
    return songs.groupBy(*scope, "track_id", "artists").agg(
        F.count("*").alias("listings")
    )


def _count_user_age_groups(users: DataFrame, scope: Sequence[str]) -> DataFrame:
    user_window = Window.partitionBy(*scope, "user_id")
    group = F.col("age_group")
    return (
        users.groupBy(
            *scope, "user_id", age_group(F.col("user_age")).alias("age_group")
        )
        .agg(F.count("*").alias("in_group"))
        .withColumn("records", F.sum("in_group").over(user_window))
        .withColumn("is_first_group", group.eqNullSafe(F.min(group).over(user_window)))
    )


def _with_weight(joined: DataFrame) -> DataFrame:
    return joined.withColumn("weight", F.col("listings") * F.col("in_group"))


def _unpivot_by_subject(weighted: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Unpivot each row into four (`subject`, `value`) rows with a weighted `listens` count."""
    subject_cols = [F.col("user_id").cast("string"), "track_id", "artists", "age_group"]
    multiplier = F.when(F.col("subject") == "age_group", F.col("records")).otherwise(1)
    unpivoted = weighted.unpivot(
        [*kept, "hour", "weight", "records"], subject_cols, "subject", "value"
    )
    return unpivoted.withColumn("listens", F.col("weight") * multiplier)


def _encode_artists(songs: DataFrame) -> DataFrame:
    """Map each distinct `artists` value to a compact, order-preserving `code`."""
    artists = (
        filter_not_null(songs, "artists")
        .select("artists")
        .distinct()
        .orderBy("artists")
    )
    code = F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")
    return materialize(artists.withColumn("code", code))
