"""Audio feature models: track similarity, clustering and genre prediction.

Each track uses the nine audio features of its first listing. Tracks missing any are excluded.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.dimensions import get_first_listings
from spintally.functions.parsing import is_finite
from spintally.operators.neighbours import nearest_neighbours
from spintally.schemas import SONGS
from spintally.workspace import materialize

AUDIO_FEATURES = tuple(name for name, dtype in SONGS.items() if dtype == "double")

NUM_CLUSTERS = 12
HOLDOUT_INTERVAL = 5
SEED = 7


def get_audio_features(songs: DataFrame) -> DataFrame:
    """Return the listing `id`, genre and features of each track whose features are all finite."""
    has_all_features = F.least(
        *(is_finite(F.col(name)).eqNullSafe(True) for name in AUDIO_FEATURES)
    )
    return get_first_listings(songs, "id", "track_genre", *AUDIO_FEATURES).filter(
        has_all_features
    )


def standardise_features(tracks: DataFrame) -> Column:
    """Return an array of the features, scaled to zero mean and unit variance over `tracks`."""
    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in AUDIO_FEATURES
    )
    means, stddevs = tracks.agg(
        F.array(*map(F.avg, AUDIO_FEATURES)), F.array(*stddevs)
    ).first()
    return F.array(
        *(
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(AUDIO_FEATURES, means, stddevs, strict=True)
        )
    )


def find_similar_tracks(songs: DataFrame, k: int = 5) -> DataFrame:
    """Find each track's `k` approximate nearest neighbours by audio, with exact `distance`."""
    tracks = materialize(get_audio_features(songs))
    points = tracks.select(
        F.col("track_id").alias("id"), standardise_features(tracks).alias("vector")
    )
    return nearest_neighbours(points, k).withColumnRenamed("id", "track_id")


def cluster_tracks_by_audio(
    songs: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each track's k-means `cluster_id` and its `squared_distance` to the centroid."""
    tracks = materialize(get_audio_features(songs))
    points = tracks.select("track_id", standardise_features(tracks).alias("vector"))
    clustered = _assign_clusters(points, num_clusters)
    coordinates = [F.col("vector")[i] for i in range(len(AUDIO_FEATURES))]
    centroids = clustered.groupBy("cluster_id").agg(
        F.array(*map(F.avg, coordinates)).alias("mean")
    )
    squared_distance = sum(
        (value - F.col("mean")[i]) ** 2 for i, value in enumerate(coordinates)
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of catalogue size.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "track_id", "cluster_id", squared_distance.alias("squared_distance")
    )


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("cluster_id", F.lit(0))
    points = points.withColumn("features", array_to_vector("vector"))
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=num_clusters, maxIter=40, tol=0.02, solver="row", seed=SEED)
    model = k_means.fit(points)
    if len(model.clusterCenters()) < num_clusters:
        # Initialisation can miss centres when few points are distinct. Each extra step finds one.
        model = k_means.setInitSteps(num_clusters).fit(points)
    return model.setPredictionCol("cluster_id").transform(points)


def predict_genres_from_audio(songs: DataFrame) -> DataFrame:
    """Return a `predicted_genre` for unlabelled tracks and for the holdout set.

    Every fifth listing is held out from training so that predictions can be evaluated against
    `track_genre`.
    """
    tracks = materialize(get_audio_features(songs))
    is_training = F.col("track_genre").isNotNull() & (
        F.col("id") % HOLDOUT_INTERVAL != 0
    )
    predictions = _predict_genres(
        tracks.filter(is_training), tracks.filter(~is_training)
    )
    return predictions.select("track_id", "track_genre", "predicted_genre")


def _predict_genres(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Predict genres with Gaussian naive Bayes, which trains in a single aggregation.

    Falls back to the most common genre if no feature varies in the training set.
    """
    has_variance = F.greatest(*(F.min(name) < F.max(name) for name in AUDIO_FEATURES))
    can_train, most_common_genre = train_df.agg(
        has_variance, F.mode("track_genre", deterministic=True)
    ).first()
    if not can_train:
        return inference_df.withColumn(
            "predicted_genre", F.lit(most_common_genre).cast("string")
        )
    features = array_to_vector(standardise_features(train_df))
    label_indexer = StringIndexer(inputCol="track_genre", outputCol="label").fit(
        train_df
    )
    examples = label_indexer.transform(train_df).withColumn("features", features)
    model = NaiveBayes(modelType="gaussian").fit(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_genre", labels=label_indexer.labels
    )
    return label_decoder.transform(
        model.transform(inference_df.withColumn("features", features))
    )
