"""Tests that StoredTable writes are atomic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spintally.operators.merges import add_by_key, replace_by_key
from spintally.schemas import to_ddl
from spintally.sinks.table import NULL_PARTITION, StoredTable, by_day, read_stored_table
from tests.compare import assert_rows_equal

SCHEMA = {"day": "date", "plays": "bigint"}
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
INITIAL_ROWS = [(MONDAY, 1), (TUESDAY, 2), (None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, to_ddl(SCHEMA))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda schema=SCHEMA: StoredTable(
        spark, f"{tmp_path}/a table", schema, by_day("day")
    )


@pytest.fixture
def table(open_table, rows):
    return open_table().overwrite(rows(*INITIAL_ROWS))


def test_unwritten_table_is_empty_with_declared_schema(spark, open_table):
    table = open_table()
    assert table.is_empty and table.read().isEmpty()
    assert dict(table.read().dtypes) == SCHEMA
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, table.path)


def test_merge_preserves_other_partitions_and_earlier_snapshots(spark, table, rows):
    snapshot_df = table.read()
    untouched_files = table.read(["2024-03-05", NULL_PARTITION]).inputFiles()
    table.merge(rows((MONDAY, 9)), ["day"], replace_by_key)
    assert_rows_equal(
        read_stored_table(spark, table.path), [(MONDAY, 9), *INITIAL_ROWS[1:]]
    )
    assert set(untouched_files) < set(table.read().inputFiles())
    assert_rows_equal(snapshot_df, INITIAL_ROWS)


def test_failed_write_leaves_table_unchanged(table, open_table):
    plays = F.when(F.col("day") == MONDAY, 7).otherwise(F.raise_error("no disk"))
    with pytest.raises(SparkRuntimeException, match="no disk"):
        table.overwrite(table.read().withColumn("plays", plays))
    assert_rows_equal(open_table().read(), INITIAL_ROWS)


def test_replayed_batch_is_skipped_after_restart(table, open_table, rows):
    table.merge(rows((None, 10)), ["day"], add_by_key, batch=0)
    reopened = open_table().merge(rows((None, 10)), ["day"], add_by_key, batch=0)
    assert_rows_equal(
        reopened.append(rows((MONDAY, 5)), batch=0).read(),
        [*INITIAL_ROWS[:2], (None, 13)],
    )


def test_batch_id_reset_raises_instead_of_dropping_data(table, rows):
    table.append(rows((MONDAY, 4)), batch=1)
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(rows((MONDAY, 5)), batch=0)


def test_appended_files_are_compacted_only_once(table, open_table, rows, monkeypatch):
    monkeypatch.setattr("spintally.sinks.table.APPENDS_PER_PACK", 2)
    first_compacted_files = (
        table.append(rows((MONDAY, 4)), batch=0).read(["2024-03-04"]).inputFiles()
    )
    table.append(rows((MONDAY, 5)), batch=1).append(rows((MONDAY, 6)), batch=2)
    result_df = open_table().append(rows((MONDAY, 6)), batch=2).read(["2024-03-04"])
    assert_rows_equal(result_df, [(MONDAY, plays) for plays in (1, 4, 5, 6)])
    assert len(result_df.inputFiles()) == 2 and set(first_compacted_files) < set(
        result_df.inputFiles()
    )


def test_concurrent_writer_fails_without_overwriting_first_commit(
    table, open_table, rows
):
    concurrent_writer = open_table()
    table.append(rows((MONDAY, 4)))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(rows((MONDAY, 5)))
    assert_rows_equal(open_table().read(), [*INITIAL_ROWS, (MONDAY, 4)])


@pytest.mark.usefixtures("table")
def test_opening_table_with_mismatched_schema_raises(open_table):
    with pytest.raises(ValueError, match="other columns"):
        open_table({"day": "date"})
