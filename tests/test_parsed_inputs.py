"""Tests for how the jobs persist parsed CSV records."""

import pyarrow.parquet as pq

from spintally.plans.inputs import STRICT, list_sources, read_sources
from spintally.sources.csv_folder import is_nonempty_file


def test_parsed_records_are_stored_with_zstd_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "user_id,track_id,listen_time\n1,a,2024-03-01 12:00:00\n"
    )
    listings = list_sources(spark, {"streams": str(tmp_path)}, is_nonempty_file())
    (listens_df,) = read_sources(listings, {"streams": ["track_id"]}, STRICT)
    (file,) = listens_df.inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
