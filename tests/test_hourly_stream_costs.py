"""Tests for the data that the hourly KPI stream writes outside its state store."""

from spintally.sources.tables import read_tables, stream_table
from spintally.streaming.reporting import keep_hourly_kpis
from tests.stored_files import count_rows_with_columns


def test_intermediate_counts_are_persisted_only_in_state_store(
    spark, odd_data, tmp_path
):
    dimension_dfs = read_tables(spark, odd_data, "songs", "users")
    table = keep_hourly_kpis(
        stream_table(spark, odd_data, "streams"), *dimension_dfs, str(tmp_path)
    )
    assert not table.is_empty
    assert (
        count_rows_with_columns(set(tmp_path.rglob("*.parquet")), "subject", "value")
        == 0
    )
