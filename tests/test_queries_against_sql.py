"""Compare query results with their reference SQL, executed in DuckDB."""

from concurrent.futures import Future

import pytest

from spintally.kpis import sql as kpis
from spintally.landing import sql as landing
from spintally.plans import sql as jobs
from spintally.registry import named_queries
from spintally.reports import sql as reports
from spintally.streaming import sql as streams
from tests.compare import assert_matches_sql
from tests.huge import treated_as_huge
from tests.side_by_side import run_cases_concurrently

REFERENCE_SQL = {
    "top_songs_daily": kpis.TOP_SONGS,
    "top_songs_per_genre": kpis.TOP_SONGS_PER_GENRE,
    "song_daily_kpis_exact": kpis.SONG_DAILY_KPIS,
    "song_listening_seconds": kpis.LISTENING_SECONDS,
    "genre_daily_kpis": kpis.GENRE_KPIS,
    "hourly_kpis": kpis.HOURLY_KPIS,
    "hourly_age_group_streams": kpis.AGE_GROUP_STREAMS,
    "song_kpi_change_log": kpis.CHANGE_LOG,
    "kpi_row_rejects": kpis.REJECTED_ROWS,
    "enriched_listens_table": kpis.ENRICHED_LISTENS,
    "song_kpi_load": jobs.LATEST_EXPORT_LOADED,
    "song_kpi_atomic_replace": jobs.EXPORTS_REPLACED,
    "song_kpi_additive_merge": jobs.UPLOADS_ADDED,
    "late_date_backfill": jobs.BACKFILLED_DAILY_SONGS,
    "songs_csv_round_trip": jobs.PUBLISHED_CATALOGUE,
    "landed_genre_kpis": jobs.GENRE_KPIS_BY_DROP,
    "landed_hourly_kpis": jobs.HOURLY_KPIS_BY_DROP,
    "dataset_validation_gate": landing.DROP_VALIDATION_RESULTS,
    "stream_files_by_name": landing.TYPED_LISTENS,
    "stream_row_quarantine": landing.REJECTED_LISTENS,
    "source_readiness": landing.SOURCE_READINESS,
    "latest_csv_file": landing.LATEST_CSV_FILES,
    "file_validation_report": landing.FILE_REPORT,
    "songs_csv_read": landing.TYPED_SONGS,
    "csv_type_inference": landing.TYPE_DRIFT,
    "top_genres_daily": reports.TOP_GENRES,
    "artist_daily_chart": reports.TOP_ARTISTS,
    "country_weekly_chart": reports.COUNTRY_WEEKLY_CHART,
    "trending_songs": reports.TRENDING_TRACKS,
    "genre_country_age_cube": reports.GENRE_COUNTRY_AGE_CUBE,
    "rolling_active_listeners": reports.ROLLING_ACTIVE_LISTENERS,
    "signup_cohort_retention": reports.COHORT_RETENTION,
    "user_listening_profile": reports.LISTENER_PROFILES,
    "listening_sessions": reports.LISTENING_SESSIONS,
    "track_skip_rates": reports.SKIP_RATES,
    "co_listened_tracks": reports.CO_LISTENED_TRACKS,
    "track_flow_rank": reports.TRACK_FLOW_RANK,
    "genre_audio_profile": reports.GENRE_AUDIO_PROFILE,
    "artist_collaboration_groups": reports.COLLABORATION_GROUPS,
    "join_coverage_audit": reports.JOIN_COVERAGE,
    "track_id_repairs": reports.TRACK_ID_REPAIRS,
    "dimension_key_conflicts": reports.KEY_CONFLICTS,
    "upload_quality_report": reports.UPLOAD_QUALITY,
    "song_kpi_scheduled_runs": streams.RUN_CHARTS,
    "stream_song_daily_totals": streams.SONG_TOTALS,
    "stream_top_songs": streams.CURRENT_CHART,
    "stream_kpi_upserts": streams.ALL_EXPORTS_LOADED,
    "stream_genre_kpis": kpis.GENRE_KPIS,
    "stream_hourly_kpis": kpis.HOURLY_KPIS,
    "stream_sliding_genre_listens": streams.GENRE_WINDOWS,
    "stream_listening_sessions": streams.SESSION_SPANS,
    "stream_dedup_listens": streams.DISTINCT_LISTENS,
    "stream_late_listen_routing": streams.HOURLY_LATENESS_COUNTS,
    "stream_validated_file_ingest": streams.PROCESSED_FILES,
}

# Queries whose plans change most when broadcast joins are unavailable and keys are skewed.
SPLITTABLE_QUERIES = [
    "top_songs_daily",
    "hourly_kpis",
    "enriched_listens_table",
    "song_kpi_atomic_replace",
    "country_weekly_chart",
    "listening_sessions",
    "track_skip_rates",
    "join_coverage_audit",
    "upload_quality_report",
]


def run_queries(spark, request, data_dir: str) -> dict[str, Future]:
    return run_cases_concurrently(
        request, lambda name: named_queries()[name](spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def odd_results(spark, request, odd_data):
    return run_queries(spark, request, odd_data)


@pytest.fixture(scope="module")
def split_results(spark, request, odd_data):
    with treated_as_huge(spark):
        return run_queries(spark, request, odd_data)


@pytest.fixture(scope="module")
def sample_results(spark, request, sample_data):
    return run_queries(spark, request, sample_data)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases(odd_results, odd_data, name):
    assert_matches_sql(odd_results[name].result(), REFERENCE_SQL[name], odd_data)


@pytest.mark.parametrize("name", SPLITTABLE_QUERIES)
def test_query_matches_sql_on_edge_cases_with_hot_keys_split(
    split_results, odd_data, name
):
    assert_matches_sql(split_results[name].result(), REFERENCE_SQL[name], odd_data)


@pytest.mark.parametrize("name", ["top_songs_daily", "genre_daily_kpis", "hourly_kpis"])
def test_core_kpis_match_sql_on_sample_data(sample_results, sample_data, name):
    assert_matches_sql(sample_results[name].result(), REFERENCE_SQL[name], sample_data)


def test_approx_listener_counts_are_within_tolerance(spark, sample_data):
    result = named_queries()["song_daily_kpis_approx"](spark, sample_data)
    assert_matches_sql(
        result, kpis.SONG_DAILY_KPIS, sample_data, estimated="unique_users"
    )
