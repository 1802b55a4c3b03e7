"""Tests for column expressions. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from spintally.functions.csv_text import first_line, split_fields, split_lines
from spintally.functions.labels import age_group, country_name, credited_artists
from spintally.functions.parsing import parse
from spintally.functions.times import epoch_seconds, week_start
from tests.odd_rows import to_csv_text

VALID_INPUTS = {
    "bigint": {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
    "double": {"1e3": 1000.0, "-.5": -0.5, "5.": 5.0},
    "decimal(38,10)": {
        "0.00000000005": Decimal("1e-10"),
        "1.7E9": Decimal(1_700_000_000),
        "1e-999999999": Decimal(0),
        "0e50": Decimal(0),
    },
    "boolean": {"TRUE": True, "false": False},
    "date": {"2024-02-29": date(2024, 2, 29)},
    "timestamp_ntz": {"2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30)},
}

INVALID_INPUTS = {
    "bigint": ["", " 1", "1\n", "12.0", str(2**63), "١٢"],
    "double": ["NaN", "Infinity", "1e999", "1d", "0x1p3"],
    "decimal(38,10)": ["1e28", "1e999999999", "NaN", "1,5"],
    "boolean": ["yes", "1", "t"],
    "date": ["2023-02-29", "2024-1-1", "2024-01-01 00:00:00", "0000-01-01"],
    "timestamp_ntz": ["2024-01-01", "2024-01-01 24:00:00", "2024-01-01 00:00:00Z"],
}


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_parse_accepts_only_strict_formats(apply, kind):
    expected = VALID_INPUTS[kind] | dict.fromkeys([None, *INVALID_INPUTS[kind]])
    actual = apply(lambda text: parse(text, kind), expected)
    assert dict(zip(expected, actual, strict=True)) == expected


def test_split_fields_round_trips_python_csv_output(apply):
    rng = Random(3)
    records = [
        ["".join(rng.choices('a,"\\ é$', k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "x," * 50_000, ""])
    assert (
        apply(split_fields, to_csv_text(records[0], records[1:]).splitlines())
        == records
    )


def test_empty_lines_and_leading_bom_are_ignored(apply):
    bodies = ["\ufeff\r\n\na,b\r\n\n1,2\n \n3", "\ufeff", "", "a\ufeff", None]
    assert apply(split_lines, bodies) == [
        ["a,b", "1,2", " ", "3"],
        [],
        [],
        ["a\ufeff"],
        None,
    ]
    assert apply(first_line, bodies) == ["a,b", None, None, "a\ufeff", None]


def test_age_groups_include_their_upper_bound(apply):
    groups = apply(age_group, [0, 1, 25, 26, 65, 66, 100, 101, None], "int")
    assert groups == [
        None,
        "18-25",
        "18-25",
        "26-35",
        "56-65",
        "66+",
        "66+",
        None,
        None,
    ]


def test_country_and_artist_labels_are_normalised(apply):
    assert apply(country_name, [" PERU ", " ", None]) == ["peru", None, None]
    assert apply(credited_artists, [" Bo ; ;Cy;Bo;bo;", ";"]) == [
        ["Bo", "Cy", "bo"],
        [],
    ]


def test_time_functions_ignore_session_time_zone(apply):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
    ]
    assert apply(epoch_seconds, timestamps, "timestamp_ntz") == [-1, 1_710_037_800]
    assert apply(week_start, timestamps, "timestamp_ntz") == [
        date(1969, 12, 29),
        date(2024, 3, 4),
    ]
