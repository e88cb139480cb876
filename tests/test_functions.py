from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from pacetally.functions import fields, text, times
from pacetally.session import configured
from tests.support import timestamp_at, create_df


def assert_column_function(spark, column_fn, sql_type, cases):
    input_df = create_df(spark, [(value,) for value in cases], f"value {sql_type}")
    assert input_df.select(column_fn(col("value"))).toArrow()[0].to_pylist() == list(
        cases.values()
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark, ansi):
    valid_cases = {"7": 7, "+7": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid_cases = dict.fromkeys(
        ["", "-", " 7", "7\n", "7.0", "1e3", "7L", "\u0667", str(2**63), None]
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_function(
            spark, fields.parse_integer, "string", valid_cases | invalid_cases
        )


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-29",
            "2025-1-05",
            "2025-01",
            "2025-01-05T10",
            "0000-01-01",
            " 2025-01-05",
        ]
    )
    assert_column_function(
        spark,
        fields.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | invalid_cases,
    )


def test_split_fields_drops_only_trailing_empty_fields(spark):
    assert_column_function(
        spark,
        fields.split_fields,
        "string",
        {",a,, b,,": ["", "a", "", " b"], '"a,b"': ['"a', 'b"']},
    )


def test_words_splits_on_non_letters(spark):
    cases = {
        " it's a_b2c ": ["it", "s", "a", "b", "c"],
        "e\u0301x \U0001d49cΩ": ["e", "x", "\U0001d49cΩ"],
        "42": [],
    }
    assert_column_function(spark, text.words, "string", cases)


def test_trailing_newline_does_not_add_empty_line(spark):
    cases = {
        "": [],
        "\ufeff": [],
        "\n": [""],
        "\ufeffa\rb\r\n\nc": ["a", "b", "", "c"],
        "a\u2028b\r\n": ["a\u2028b"],
    }
    assert_column_function(spark, text.file_lines, "string", cases)


def test_spaces_and_control_characters_count_as_padding(spark):
    assert_column_function(
        spark,
        text.trim_padding,
        "string",
        {"\x00 a b\t\x1f": "a b", "\u00a0a": "\u00a0a"},
    )
    assert_column_function(
        spark, text.is_blank, "string", {"": True, " \x01": True, "\u00a0": False}
    )


def test_utf16_length_counts_code_units(spark):
    assert_column_function(
        spark, text.utf16_length, "string", {"": 0, "é": 1, "a\U0001f3c3": 3}
    )


def test_format_fields_preserves_declared_order(spark):
    cases = {3: "z: 3, a: x", None: "z: null, a: x"}
    assert_column_function(
        spark,
        lambda value: text.format_fields({"z": value, "a": lit("x")}),
        "int",
        cases,
    )


def test_windows_are_half_open_before_and_after_epoch(spark):
    cases = {
        timestamp_at(60): timestamp_at(60),
        timestamp_at(60, microseconds=-1): timestamp_at(0),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): datetime(
            1969, 12, 31, 23, tzinfo=UTC
        ),
    }
    assert_column_function(
        spark,
        lambda timestamp: times.window_start(timestamp, times.HOUR),
        "timestamp",
        cases,
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_display_time_repeats_hour_when_dst_ends(spark, session_zone):
    cases = {
        datetime(2025, 11, 2, hour, tzinfo=UTC): "2025-11-02 01:00:00.000"
        for hour in (8, 9)
    }
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_column_function(spark, times.display_time, "timestamp", cases)


def test_parse_bound_uses_game_time_zone():
    start, stop = (
        times.to_epoch_millis(times.parse_bound(f"2025-11-0{day}-00-00"))
        for day in (2, 3)
    )
    assert (start, stop - start) == (1_762_066_800_000, 25 * 3_600_000)


def test_out_of_range_epoch_millis_return_null(spark):
    cases = {
        0: times.EPOCH,
        253_402_300_800_000: None,
        -62_135_596_800_001: None,
        2**63 - 1: None,
    }
    assert_column_function(spark, times.from_epoch_millis, "bigint", cases)


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    cases = {date(2025, 2, 28): 20, date(2025, 3, 1): 21, date(2004, 2, 28): -1}
    assert_column_function(
        spark, lambda day: times.age_on(day, lit(date(2004, 2, 29))), "date", cases
    )
