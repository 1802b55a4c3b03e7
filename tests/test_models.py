"""Tests that evaluate the models against holdout weeks, brute-force results and simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from spintally.models import artificial, queries, recommendations, sound
from spintally.models.queries import AS_OF
from spintally.reports.sql import GENRE_LISTENS
from spintally.schemas import LISTENS, SONGS, USERS, to_ddl
from tests import odd_rows
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)


def load_standardised_audio_features(data_dir: str) -> pd.DataFrame:
    first_listings_sql = "FROM songs QUALIFY id = min(id) OVER (PARTITION BY track_id)"
    songs = (
        connect_duckdb(data_dir).sql(first_listings_sql).to_arrow_table().to_pandas()
    )
    features = songs.dropna(subset="track_id").set_index("track_id")[
        list(sound.AUDIO_FEATURES)
    ]
    features = features[np.isfinite(features).all(axis=1)].sort_index()
    return (features - features.mean()) / features.std(ddof=0)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - target) ** 2).sum(axis=1) for target in targets], axis=1
    )


def tracks_by_user(data_dir: str, condition: str) -> dict[int, set[str]]:
    sql = f"""
    SELECT user_id, list(track_id) FROM streams
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND {condition} GROUP BY ALL
    """
    return {
        user: set(tracks)
        for user, tracks in connect_duckdb(data_dir).sql(sql).fetchall()
    }


@pytest.fixture(params=["odd_data", "large_sample_data"])
def catalogue(request) -> str:
    return request.getfixturevalue(request.param)


def test_similar_tracks_have_high_nearest_neighbour_recall(spark, catalogue):
    features = load_standardised_audio_features(catalogue)
    neighbours = queries.similar_songs_by_audio(spark, catalogue).toArrow().to_pandas()
    assert (neighbours.track_id != neighbours.neighbour_id).all()
    assert (
        len(neighbours)
        == len(neighbours.drop_duplicates(["track_id", "neighbour_id"]))
        == 5 * len(features)
    )
    deltas = (
        features.loc[neighbours.track_id].to_numpy()
        - features.loc[neighbours.neighbour_id].to_numpy()
    )
    assert np.allclose(neighbours.distance, np.linalg.norm(deltas, axis=1))

    sample = features.head(400)
    fifth_sq_distance = np.sort(
        squared_distances(features.to_numpy(), sample.to_numpy()), axis=0
    )[5]
    evaluated = neighbours.join(
        pd.Series(fifth_sq_distance, sample.index, name="fifth"),
        on="track_id",
        how="inner",
    )
    assert (evaluated.distance**2 <= evaluated.fifth + 1e-9).mean() >= 0.9


def test_cluster_inertia_is_close_to_converged_k_means(spark, catalogue):
    actual = queries.song_audio_clusters(spark, catalogue).toArrow().to_pandas()
    features = load_standardised_audio_features(catalogue)
    assert sorted(actual.track_id) == list(features.index)
    assert set(actual.cluster_id) == set(range(12))

    points = features.loc[actual.track_id]

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return squared_distances(
            points.to_numpy(), points.groupby(labels).mean().to_numpy()
        )

    distances = compute_centroid_distances(actual.cluster_id.to_numpy())
    assert np.allclose(
        actual.squared_distance, distances[np.arange(len(actual)), actual.cluster_id]
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95
    labels = np.arange(len(points)) % 12
    for _ in range(60):
        labels = compute_centroid_distances(labels).argmin(axis=1)
    assert (
        actual.squared_distance.mean()
        <= 1.15 * compute_centroid_distances(labels).min(axis=1).mean()
    )


@pytest.mark.parametrize("distinct", [1, 5, 12])
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, distinct):
    songs = [
        odd_rows.make_song(
            n,
            str(n),
            **dict.fromkeys(sound.AUDIO_FEATURES, 3.0 ** min(n, distinct - 1)),
        )
        for n in range(60)
    ]
    actual = sound.cluster_tracks_by_audio(
        spark.createDataFrame(songs, to_ddl(SONGS))
    ).collect()
    assert {row.cluster_id for row in actual} == set(range(distinct))


def test_genre_holdout_accuracy_beats_majority_class_baseline(spark, sample_data):
    predictions = queries.genre_from_audio(spark, sample_data).toArrow().to_pandas()
    assert predictions.predicted_genre.notna().all()
    holdout = predictions.dropna()
    majority_class_share = holdout.track_genre.value_counts(normalize=True).max()
    assert (
        holdout.track_genre == holdout.predicted_genre
    ).mean() >= 2 * majority_class_share


def test_genres_are_predicted_from_training_tracks_only(spark):
    def make_listing(
        listing_id: int, track: str | None, genre: str | None, feature_value: float
    ) -> tuple:
        features = dict.fromkeys(sound.AUDIO_FEATURES, feature_value)
        return odd_rows.make_song(listing_id, track, track_genre=genre, **features)

    folk = [make_listing(n, f"q{n}", "folk", n / 100) for n in (1, 2, 3)]
    metal = [make_listing(n, f"l{n}", "metal", 1 - n / 100) for n in (6, 7, 8)]
    non_training = [
        make_listing(10, "held out", "polka", 0.9),
        make_listing(11, "genreless", None, 0.0),
        make_listing(12, "genreless", "later listing", 0.0),
        make_listing(13, "silent", None, math.nan),
        make_listing(14, None, None, 0.5),
    ]
    actual_df = sound.predict_genres_from_audio(
        spark.createDataFrame(folk + metal + non_training, to_ddl(SONGS))
    )
    assert_rows_equal(
        actual_df, [("held out", "polka", "metal"), ("genreless", None, "folk")]
    )


@pytest.mark.parametrize("genre", [None, "pop"])
def test_genre_prediction_with_minimal_training_data(spark, genre):
    features = dict.fromkeys(sound.AUDIO_FEATURES, 0.5)
    songs = [
        odd_rows.make_song(1, "a", track_genre=genre, **features),
        odd_rows.make_song(5, "b", **features),
    ]
    actual_df = sound.predict_genres_from_audio(
        spark.createDataFrame(songs, to_ddl(SONGS))
    )
    assert_rows_equal(actual_df.where("track_id = 'b'"), [("b", None, genre)])


def test_recommendations_beat_popularity_baseline_on_holdout_week(spark, sample_data):
    history = tracks_by_user(sample_data, f"listen_time < '{AS_OF}'")
    holdout = tracks_by_user(sample_data, f"listen_time >= '{AS_OF}'")
    listener_counts = Counter(track for tracks in history.values() for track in tracks)
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = {
        u: set(islice((t for t in popular_tracks if t not in history[u]), 10))
        for u in history
    }
    recommended = defaultdict(set)
    for user, _, track, _ in collect_sorted_rows(
        queries.track_recommendations(spark, sample_data)
    ):
        recommended[user].add(track)

    def count_hits(predictions: dict[int, set[str]]) -> int:
        return sum(
            bool(tracks & holdout.get(user, set()))
            for user, tracks in predictions.items()
        )

    assert all(
        len(recommended[user] - tracks) == 10 for user, tracks in history.items()
    )
    assert count_hits(recommended) > count_hits(baseline)
    assert len(set().union(*recommended.values())) >= 2 * len(
        set().union(*baseline.values())
    )


def test_recommendations_fall_back_to_lower_ranked_unheard_tracks(spark):
    tracks = "abcdefgh"
    history = {1: "b", 2: "abc", 3: "abcdefh", 4: tracks}
    interactions = [
        (user, track, 0)
        for user, heard_tracks in history.items()
        for track in heard_tracks
    ]
    scores = [(0, track, -float(rank)) for rank, track in enumerate(tracks)]
    actual_df = recommendations.select_top_unheard_tracks(
        spark.createDataFrame(
            interactions, "user_id long, track_id string, segment int"
        ),
        spark.createDataFrame(scores, "segment int, track_id string, score double"),
        places=2,
    )
    expected = [(1, 1, "a"), (1, 2, "c"), (2, 1, "d"), (2, 2, "e"), (3, 1, "g")]
    assert_rows_equal(actual_df.drop("score"), expected)


def test_recommendations_on_edge_case_data_are_complete_and_ordered(spark, odd_data):
    history = tracks_by_user(odd_data, f"listen_time < '{AS_OF}'")
    tracks = set().union(*history.values())
    actual = sorted(queries.track_recommendations(spark, odd_data).collect())
    for user, heard_tracks in history.items():
        user_rows = [row for row in actual if row.user_id == user]
        assert [row.position for row in user_rows] == list(
            range(1, min(10, len(tracks - heard_tracks)) + 1)
        )
        assert len(
            {row.track_id for row in user_rows} & (tracks - heard_tracks)
        ) == len(user_rows)
        assert [row.score for row in user_rows] == sorted(
            (row.score for row in user_rows), reverse=True
        )


def test_churn_scores_rank_better_than_recency_baseline(spark, sample_data):
    scores = queries.listener_churn_scores(spark, sample_data).toArrow().to_pandas()
    sql = f"SELECT DISTINCT user_id FROM streams WHERE listen_time >= '{AS_OF}'"
    churned = ~scores.user_id.isin(
        [user for (user,) in connect_duckdb(sample_data).sql(sql).fetchall()]
    )
    # The mean rank of churned users increases with ROC AUC.
    assert (
        scores.churn_probability.rank()[churned].mean()
        > scores.days_silent.rank()[churned].mean()
    )
    assert scores.churn_probability.mean() == pytest.approx(churned.mean(), abs=0.15)


def test_churn_scores_cover_every_listener_before_cutoff(spark, odd_data):
    sql = f"""
    SELECT user_id, count(*) AS past_listens,
           (DATE '{AS_OF}' - max(listen_time)::DATE)::INT AS days_silent
    FROM streams WHERE user_id IS NOT NULL AND listen_time < '{AS_OF}' GROUP BY user_id
    """
    scores_df = queries.listener_churn_scores(spark, odd_data)
    assert_matches_sql(scores_df.drop("churn_probability"), sql, odd_data)


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample_data):
    sql = f"""
    SELECT track_genre, date_trunc('hour', listen_time) AS hour_start, count(*) AS listens
    FROM ({GENRE_LISTENS}) WHERE listen_time >= DATE '{AS_OF}' - 28 GROUP BY ALL
    """
    counts = connect_duckdb(sample_data).sql(sql).to_arrow_table().to_pandas()
    genre_means = counts[counts.hour_start < AS_OF].groupby(
        "track_genre"
    ).listens.sum() / (28 * 24)
    forecast = queries.hourly_listen_forecast(spark, sample_data).toArrow().to_pandas()
    holdout = forecast.merge(counts, how="left").fillna(0)
    lagged_counts = counts.assign(hour_start=counts.hour_start + timedelta(7))

    def sum_squared_errors(predictions: pd.Series) -> float:
        return ((predictions - holdout.listens) ** 2).sum()

    assert (forecast.groupby("track_genre").size() == 168).all()
    assert (
        forecast.merge(lagged_counts, how="left").fillna(0).listens
        == forecast.last_week_listens
    ).all()
    assert sum_squared_errors(holdout.forecast_listens) < sum_squared_errors(
        holdout.last_week_listens
    )
    assert sum_squared_errors(holdout.forecast_listens) < sum_squared_errors(
        holdout.track_genre.map(genre_means).fillna(0)
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.listener_churn_scores,
        queries.hourly_listen_forecast,
        queries.track_recommendations,
    ],
)
def test_future_listens_do_not_leak_into_predictions(spark, odd_data, tmp_path, model):
    tables = odd_rows.generate_tables()
    cutoff = datetime.fromisoformat(AS_OF)
    tables["streams"] = [row for row in tables["streams"] if row[2] and row[2] < cutoff]
    for name in ("streams", "songs", "users"):
        odd_rows.write_table(tmp_path, name, tables[name])
    predictions = collect_sorted_rows(model(spark, odd_data))
    assert predictions and all(0 <= row[-1] < math.inf for row in predictions)
    assert_rows_equal(model(spark, str(tmp_path)), predictions)


def test_flags_looping_and_stream_farms_but_not_duplicate_uploads(spark):
    start = datetime(2024, 3, 1)
    loop_listens = [(1, "t0", start + timedelta(minutes=3 * n)) for n in range(1_000)]
    farm_listens = [(2, f"t{n}", start + timedelta(seconds=31 * n)) for n in range(300)]
    organic_listens = [
        (3, f"t{n}", start + timedelta(n // 20, minutes=3 * (n % 20)))
        for n in range(200)
    ]
    listens = [
        *loop_listens,
        *farm_listens,
        *organic_listens * 10,
        (4, "t0", start),
        (None, None, None),
    ]
    songs = [odd_rows.make_song(n, f"t{n}", duration_ms=180_000) for n in range(300)]
    scores_df = artificial.score_artificial_listening(
        spark.createDataFrame(listens, to_ddl(LISTENS)),
        spark.createDataFrame(songs, to_ddl(SONGS)),
        spark.createDataFrame(
            [(user, *[None] * 4) for user in (1, 2, 3, 3)], to_ddl(USERS)
        ),
    )
    expected = [(1, 1_000, True), (2, 300, True), (3, 200, False), (4, 1, False)]
    assert_rows_equal(scores_df.select("user_id", "plays", "suspicious"), expected)
