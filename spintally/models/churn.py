"""Predict each listener's probability of being inactive in the coming week.

Training examples are point-in-time snapshots from one and two weeks earlier. A logistic regression
is fitted on each user's activity before the cutoff, with labels taken from the following week.
"""

from datetime import date, timedelta
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.dimensions import deduplicate_users
from spintally.functions.times import listen_date, timestamp_literal
from spintally.operators.filters import filter_not_null
from spintally.workspace import materialize

HORIZON_DAYS = 7
TRAINING_WEEKS = 2
LOOKBACK_DAYS = 21


def predict_churn(listens: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """Predict each user's `churn_probability` for the week starting on `as_of` from prior listens."""
    as_of_date = date.fromisoformat(as_of)
    cutoffs = [
        as_of_date - timedelta(HORIZON_DAYS * weeks_ago)
        for weeks_ago in range(TRAINING_WEEKS + 1)
    ]
    history = filter_not_null(listens, "user_id").filter(
        F.col("listen_time") < timestamp_literal(as_of)
    )
    sign_ups = deduplicate_users(users).select("user_id", "created_at")
    activity = materialize(
        _aggregate_user_activity(history, cutoffs).join(sign_ups, "user_id", "left")
    )

    probability = _fit_churn_probability(
        activity.filter(F.col("cut_off") < as_of_date)
    ).alias("churn_probability")
    current_activity = activity.filter(F.col("cut_off") == as_of_date)
    return current_activity.select(
        "user_id", "past_listens", "days_silent", probability
    )


def _aggregate_user_activity(history: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Aggregate per user and cutoff with prior listens; `label` is 1 if the next week has none."""
    days_ago = F.datediff("cut_off", "listen_date")
    before_cutoff = days_ago > 0

    def count_active_days_within(days: int) -> Column:
        return F.count_if(before_cutoff & (days_ago <= days))

    activity = (
        history.groupBy("user_id", listen_date())
        .count()
        .withColumn("cut_off", F.explode(F.lit(cutoffs)))
        .groupBy("user_id", "cut_off")
        .agg(
            F.sum(F.when(before_cutoff, F.col("count"))).alias("past_listens"),
            F.min(F.when(before_cutoff, days_ago)).alias("days_silent"),
            F.max(days_ago).alias("days_known"),
            count_active_days_within(HORIZON_DAYS).alias("recent_days"),
            count_active_days_within(LOOKBACK_DAYS).alias("habit_days"),
            F.count_if(before_cutoff).alias("active_days"),
            (F.count_if(~before_cutoff & (days_ago > -HORIZON_DAYS)) == 0)
            .cast("double")
            .alias("label"),
        )
    )
    return filter_not_null(activity, "days_silent")


def _feature_columns() -> list[Column]:
    """Build the features, using rates rather than totals since earlier cutoffs have less history."""
    days_inactive = F.least("days_silent", F.lit(LOOKBACK_DAYS))
    account_age_days = F.greatest(F.datediff("cut_off", "created_at"), "days_known")
    activity_rate = (F.col("habit_days") + 0.5) / (
        F.least("days_known", F.lit(LOOKBACK_DAYS)) + 4
    )
    return [
        F.log(days_inactive),
        F.log(activity_rate),
        # Expected number of active days since the last listen, at the user's usual activity rate.
        days_inactive * activity_rate,
        F.log1p("recent_days"),
        F.log1p("habit_days"),
        F.log(F.col("past_listens") / F.col("active_days")),
        F.log(F.least(account_age_days, F.lit(365))),
    ]


def _fit_churn_probability(training: DataFrame) -> Column:
    """Fit the model and return churn probability as an expression over the activity columns.

    Falls back to the smoothed churn rate if the training data does not contain both classes.
    """
    num_examples, num_churned = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_churned in (0, num_examples):
        return F.lit((num_churned + 1) / (num_examples + 2))
    features = _feature_columns()
    vectors = training.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(vectors)
    terms = map(mul, features, model.coefficients.toArray().tolist())
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))
