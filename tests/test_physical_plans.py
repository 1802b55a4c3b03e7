"""Tests for physical plan properties that determine query cost at scale."""

import re
from types import SimpleNamespace

import pytest

from spintally.kpis.hours import hourly_kpis
from spintally.registry import named_queries
from spintally.sources.tables import read_tables
from spintally.workspace import materialize, get_shared_folder


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, odd_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_songs_uses_partial_rank_column_pruning_and_filter_pushdown(plan_of):
    plan = plan_of("top_songs_per_genre")
    assert re.search(r"rank\(total_listens#\w+\), 3, Partial", plan)
    assert "ReadSchema: struct<track_id:string,listen_time:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(track_id)]" in plan


@pytest.mark.parametrize(
    "name", ["genre_daily_kpis", "hourly_kpis", "listening_sessions"]
)
def test_plan_scans_listens_once_and_avoids_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"ReadSchema: .*listen_time", plan)) == 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_sessions_without_user_skew_use_one_shuffle(plan_of):
    assert len(re.findall(r"\) Exchange", plan_of("listening_sessions"))) == 1


@pytest.mark.usefixtures("as_if_huge")
def test_large_dimensions_are_salted_instead_of_broadcast(plan_of):
    plan = plan_of("hourly_kpis")
    assert "Broadcast" not in plan
    assert "_salt" in plan


@pytest.mark.usefixtures("as_if_huge")
def test_hot_user_and_track_keys_are_detected_in_one_extra_scan(spark, odd_data):
    listens, songs, users = read_tables(spark, odd_data, "streams", "songs", "users")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    hourly_kpis(listens.mapInArrow(count_rows, listens.schema), songs, users).collect()
    assert rows_read.value == 2 * listens.count()


@pytest.mark.parametrize("name", ["source_readiness", "latest_csv_file"])
def test_listing_reports_do_not_read_file_contents(plan_of, name):
    assert "body" not in plan_of(name)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
