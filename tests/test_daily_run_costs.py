"""Tests for the daily job's input split size."""

from types import SimpleNamespace

import pytest

from spintally.plans import daily_run
from spintally.plans.inputs import InputFolders
from spintally.session import configured

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def test_loads_use_small_splits_and_restore_session_config(
    spark, tmp_path, monkeypatch
):
    def fail_with_split_size(*_):
        raise RuntimeError(spark.conf.get(SPLIT_SIZE_SETTING))

    monkeypatch.setattr(
        daily_run, "_list", lambda *_: {"streams": SimpleNamespace(count=1)}
    )
    monkeypatch.setattr(daily_run, "read_sources", lambda *_: [None] * 3)
    for name in ("_load_genres", "_load_hours"):
        monkeypatch.setattr(daily_run, name, fail_with_split_size)
    folders = InputFolders(*(str(tmp_path / name) for name in InputFolders._fields))
    with configured(spark, {SPLIT_SIZE_SETTING: "128m"}):
        with pytest.raises(RuntimeError, match="16m"):
            daily_run.run_daily_kpis(
                spark, folders, None, None, str(tmp_path / "archive")
            )
        assert spark.conf.get(SPLIT_SIZE_SETTING) == "128m"
