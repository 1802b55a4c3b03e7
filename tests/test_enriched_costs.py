"""Tests for when enriched listens are shuffled before their wide rows are written."""

import pytest

from spintally.plans.publishing import publish_enriched_listens
from spintally.schemas import SONGS, USERS, to_ddl
from tests import odd_rows


@pytest.mark.parametrize(("days", "rebalanced"), [(3, False), (70, True)])
def test_rebalances_by_day_only_for_long_history(
    spark, tmp_path, monkeypatch, days, rebalanced
):
    listen_time_expr = (
        "timestampadd(DAY, id, timestamp_ntz'2024-01-01 12:00:00') AS listen_time"
    )
    listens_df = spark.range(days).selectExpr(
        "1L AS user_id", "'a' AS track_id", listen_time_expr
    )
    songs_df = spark.createDataFrame([odd_rows.make_song(1, "a")], to_ddl(SONGS))
    users_df = spark.createDataFrame([(1, "Kim", 30, None, None)], to_ddl(USERS))
    original_hint, hints = type(listens_df).hint, []
    monkeypatch.setattr(
        type(listens_df),
        "hint",
        lambda *args: hints.append(args[1]) or original_hint(*args),
    )
    table = publish_enriched_listens(listens_df, songs_df, users_df, str(tmp_path))
    assert ("rebalance" in hints) == rebalanced
    assert (table.read().count(), table.read({"2024-01-02"}).count()) == (days, 1)
