"""Test column expressions against hand-calculated expected values."""

import csv
import io
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardlens.functions import calendar, hashing, parsing, rates
from wardlens.reports.signals import TEMPERATURE_BANDS, WARMEST_BAND
from wardlens.sources.tables import literal_table


def evaluate(spark, schema, cases, build_expr):
    """Apply an expression to each input in ``cases`` and return the results keyed by input."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = literal_table(spark, inputs, schema)
    results = df.select(build_expr(*map(F.col, df.columns))).collect()
    return dict(zip(cases, [row[0] for row in results]))


def test_rate_is_zero_without_capacity_and_null_without_occupancy(spark):
    cases = {
        (85, 100): 0.85,
        (5, 0): 0,
        (5, -1): 0,
        (5, None): 0,
        (None, 100): None,
        (None, 0): 0,
    }
    assert evaluate(spark, "a double, b double", cases, rates.occupancy_rate) == cases


def test_pressure_threshold_is_exclusive(spark):
    cases = {0.85: 0, 0.86: 1, None: 0}
    assert evaluate(spark, "a double", cases, rates.pressure_flag) == cases


def test_spike_detection_uses_exact_arithmetic(spark):
    cases = {(60, 50): False, (61, 50): True, (1, 0): True, (None, 50): None}
    cases |= {(6 * n, 5 * n): False for n in range(1, 200)} | {
        (2**31 - 1, 2**31 - 1): False
    }
    assert evaluate(spark, "a int, b int", cases, rates.is_spike) == cases


def test_band_lower_bound_is_inclusive(spark):
    freezing, very_cold, cold, mild = TEMPERATURE_BANDS
    cases = {
        -0.25: freezing,
        0: very_cold,
        5: cold,
        10: mild,
        15: WARMEST_BAND,
        None: None,
    }

    def classify_temperature(degrees):
        return rates.label_below(degrees, TEMPERATURE_BANDS, WARMEST_BAND)

    assert evaluate(spark, "a double", cases, classify_temperature) == cases


def test_deviation_is_flagged_only_beyond_tolerance(spark):
    cases = {
        (0.96, 0.9): "Above Average (+5%)",
        (0.84, 0.9): "Below Average (-5%)",
        (0.55, 0.5): "Within Normal Range",
        (0.9, None): "Within Normal Range",
    }
    assert (
        evaluate(spark, "a double, b double", cases, rates.classify_deviation) == cases
    )


def test_row_hash_is_stable_under_floating_point_error(spark):
    sums_df = literal_table(
        spark, [(1, 0.1 + 0.2), (1, 0.3), (2, 0.3)], "key int, total double"
    )
    first, recomputed, other = sums_df.select(
        hashing.deterministic_row_hash(sums_df)
    ).collect()
    assert first == recomputed != other


def test_reporting_weeks_match_iterative_reference(spark):
    cases, week = {}, 0
    for offset in range((date(2031, 1, 1) - date(1995, 1, 1)).days):
        day = date(1995, 1, 1) + timedelta(offset)
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        cases[day] = week

    assert cases[date(2000, 12, 31)] == 54
    assert (
        evaluate(spark, "a date", cases, lambda _: calendar.reporting_week("a")[1])
        == cases
    )


def test_epoch_seconds_convert_to_utc_date(spark):
    cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        2**62: None,
    }
    assert evaluate(spark, "a bigint", cases, calendar.epoch_date) == cases


@pytest.mark.parametrize(
    "parse, accepted, rejected",
    [
        (
            parsing.parse_decimal,
            {"12": 12, " +3 ": 3, "1e3": 1000, "-.5": -0.5, "2.": 2, "1E-2": 0.01},
            [
                "-",
                "",
                ".",
                "1,234",
                "NaN",
                "Infinity",
                "12d",
                "1e999",
                "0x1F",
                "١٢",
                "\t1",
                "1\n",
            ],
        ),
        (
            parsing.parse_count,
            {"0": 0, "999999999": 999_999_999},
            ["<1", "", " 1", "-1", "1" * 10],
        ),
        (
            parsing.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-2-9",
                "2024",
                "2024-02-29T00:00",
                " 2024-02-29",
                "0000-01-01",
            ],
        ),
        (parsing.strip_white_space, {"\t\xa0a  b\n\u2003": "a  b", "\u0085 ": ""}, []),
        (parsing.trim_to_null, {" a ": "a", "\ta": "\ta"}, ["", "  "]),
    ],
)
def test_string_parsing_is_strict(spark, parse, accepted, rejected):
    cases = accepted | dict.fromkeys([*rejected, None])
    assert evaluate(spark, "a string", cases, parse) == cases


def test_date_keys_must_be_valid_calendar_dates(spark):
    invalid = [
        20230229,
        20242512,
        20240100,
        20240001,
        1240101,
        120240101,
        -20240101,
        2**62,
        None,
    ]
    cases = {20240229: True, 15821010: True, 99991231: True} | dict.fromkeys(
        invalid, False
    )
    assert evaluate(spark, "a bigint", cases, parsing.is_date_key) == cases


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    lines=st.lists(
        st.lists(st.text('a é",\r\n', max_size=5), min_size=2, max_size=4), max_size=5
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_parsing_round_trips_stdlib_writer_output(spark, lines, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(lines)
    cases = {buffer.getvalue(): lines}

    def parse_csv(document):
        return F.transform(parsing.split_csv_lines(document), parsing.csv_fields)

    assert evaluate(spark, "a string", cases, parse_csv) == cases
