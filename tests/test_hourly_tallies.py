"""Tests that hourly KPIs avoid reshuffling IDs that their joins have already partitioned."""

from spintally.kpis.hours import compute_hourly_counts
from tests.compare import assert_rows_equal


def test_user_and_track_ids_are_aggregated_into_one_row_per_subject(spark):
    ids_df = spark.range(40)
    listen_time_expr = "timestamp_ntz'2024-03-01 12:00:00' AS listen_time"
    counts_df = compute_hourly_counts(
        ids_df.selectExpr(
            "id % 20 AS user_id", "string(id) AS track_id", listen_time_expr
        ),
        ids_df.selectExpr("string(id) AS track_id", "'Bo' AS artists"),
        ids_df.selectExpr("id % 20 AS user_id", "if(id < 20, 30, NULL) AS user_age"),
    )
    expected = [
        ("user_id", 80, 20),
        ("track_id", 80, 40),
        ("artists", 80, 1),
        ("age_group", 80, 1),
    ]
    assert_rows_equal(counts_df.select("subject", "listens", "values"), expected)
