"""End-to-end tests for file-based batch jobs. Members, players and malformed lines are synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException

from pacetally.functions.times import MINUTE, to_epoch_millis, parse_bound
from pacetally.jobs import words
from pacetally.jobs.loaders import load_csv
from pacetally.jobs.scores import load_game_log, write_team_scores, write_user_scores
from pacetally.jobs.words import (
    write_filtered_word_counts,
    write_windowed_word_counts,
    write_word_counts,
)
from pacetally.operators.csv_rows import CODED_VALUES, FITNESS, CsvLayout
from pacetally.sources.text_files import read_lines, write_lines
from pacetally.sources.warehouse import read_table
from tests.support import assert_rows_equal, timestamp_at, create_df, read_output_lines


@pytest.fixture
def write(tmp_path):
    """Provide a function that writes an input file and returns a glob matching all input files."""

    def write_file(name, lines, line_ending="\n"):
        (tmp_path / f"{name}.in").write_bytes(line_ending.join(lines).encode())
        return f"{tmp_path}/*.in"

    return write_file


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_load_csv_overwrites_table_and_quarantines_malformed_lines(spark, write, table):
    valid_line = "7,Ann,,F,1990-01-31,60,,8,2000,300,2025-03-01"
    write("mac", [f"\ufeff{FITNESS.header}", valid_line, "8,Bo"], "\r")
    pattern = write(
        "windows",
        [valid_line, "", f"{valid_line},9", "x", "9,,,,1990-02-30", ""],
        "\r\n",
    )
    for _ in range(2):
        assert load_csv(spark, pattern, table, FITNESS) == {
            "loaded_lines": 3,
            "rejected_lines": 3,
        }
    expected_row = (
        7,
        "Ann",
        "",
        "F",
        date(1990, 1, 31),
        60,
        None,
        8,
        2000,
        300,
        date(2025, 3, 1),
    )
    assert_rows_equal(
        read_table(spark, table), [expected_row, expected_row, (8, "Bo", *[None] * 9)]
    )
    rejects = read_table(spark, f"{table}_rejects").where(
        "endswith(source_file, 'windows.in')"
    )
    assert_rows_equal(
        rejects.select("reason", "field_no"),
        [("too_many_fields", 12), ("bad_number", 1), ("bad_date", 5)],
    )


def test_load_csv_rejects_table_schema_mismatch(spark, write, table):
    pattern = write("codes", ["1,a,b,c"])
    load_csv(spark, pattern, table, CODED_VALUES)
    with pytest.raises(ValueError, match="but the job writes"):
        load_csv(spark, pattern, table, FITNESS)
    assert_rows_equal(read_table(spark, table), [("1", "a", "b", "c")])


@pytest.mark.parametrize("schema", ["a string", "a string, b double"])
def test_csv_layout_rejects_header_mismatch_and_unsupported_types(schema):
    with pytest.raises(ValueError):
        CsvLayout("A,B", schema)


def test_word_counts_and_line_statistics(spark, write, output):
    write("one", ["hi there", "hi", "hi sue bob"])
    statistics = write_word_counts(
        spark, write("two", ["hi sue", "", "bob hi"]), str(output), shards=2
    )
    assert read_output_lines(output) == ["bob: 2", "hi: 5", "sue: 2", "there: 1"]
    assert len(list(output.glob("part-*"))) == 2
    assert statistics == {
        "line_count": 6,
        "blank_lines": 1,
        "total_length": 32,
        "min_length": 0,
        "max_length": 10,
    }


def test_line_round_trip_preserves_leading_byte_order_mark(spark, output):
    lines = [("\ufefffirst",), ("\ufeffsecond",), ("",)]
    write_lines(create_df(spark, lines, "line string"), str(output))
    assert_rows_equal(read_lines(spark, str(output)).select("line"), lines)


def test_existing_output_is_not_overwritten(spark, write, output):
    write_word_counts(spark, write("text", ["old"]), str(output))
    with pytest.raises(AnalysisException, match="already exists"):
        write_word_counts(spark, write("text", ["new"]), str(output))
    assert read_output_lines(output) == ["old: 1"]


@pytest.mark.parametrize(
    ("word_filter", "lines"), [("oak|elm", ["elm: 1", "oak: 3"]), ("ash", [])]
)
def test_filter_matches_whole_words_and_counts_matched_and_unmatched(
    spark, write, output, word_filter, lines
):
    pattern = write("text", ["oak elms Oak oak", "soak elm oak"])
    counters = write_filtered_word_counts(spark, pattern, str(output), word_filter)
    assert read_output_lines(output) == lines
    assert counters == {"matched_words": len(lines), "unmatched_words": 5 - len(lines)}


def test_windowed_counts_retry_is_idempotent(spark, write, output):
    def run_job(pattern):
        write_windowed_word_counts(
            spark,
            pattern,
            str(output),
            20 * MINUTE,
            start=timestamp_at(-20),
            stop=timestamp_at(20),
            shards=1,
        )
        return {
            partition_dir.name: read_output_lines(partition_dir)
            for partition_dir in output.glob("window=*")
        }

    first_output = run_job(write("text", ["salt pepper"] * 200))
    write("more", ["salt pepper"] * 50)
    assert run_job(write("text", ["salt pepper"] * 150)) == first_output
    assert sorted(first_output) == [
        "window=2025-10-31T234000Z_2025-11-01T000000Z",
        "window=2025-11-01T000000Z_2025-11-01T002000Z",
    ]
    assert len(list(output.rglob("part-*"))) == 2
    counts = [
        [int(line.split(": ")[1]) for line in lines] for lines in first_output.values()
    ]
    assert all(pepper_count == salt_count for pepper_count, salt_count in counts)
    assert sum(salt_count for _, salt_count in counts) == 200


def test_delayed_windowed_counts_retry_reuses_original_bounds(
    spark, write, output, monkeypatch
):
    run_times = iter([timestamp_at(0), timestamp_at(30)])

    class FakeDatetime(datetime):
        @classmethod
        def now(cls, tz):
            return next(run_times)

    monkeypatch.setattr(words, "datetime", FakeDatetime)
    for _ in range(2):
        write_windowed_word_counts(spark, write("text", ["salt"] * 600), str(output))
    assert (
        sum(int(line.removeprefix("salt: ")) for line in read_output_lines(output))
        == 600
    )


def test_rerun_does_not_duplicate_error_log_entries(spark, write, output, tmp_path):
    pattern = write("log", ["ada,red,1,99999999", "junk"])
    error_dir = tmp_path / "errors"
    for _ in range(2):
        write_team_scores(spark, pattern, str(output), error_log=str(error_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        write_user_scores(spark, pattern, str(output), error_log=str(error_dir))
    assert [json.loads(entry)["line"] for entry in read_output_lines(error_dir)] == [
        "junk"
    ]


def test_user_scores_count_and_log_malformed_lines(spark, write, output, tmp_path):
    malformed_lines = [
        "",
        "ada,red,1",
        "ada,red,one,5",
        "ada,red,1,noon",
        f"ada,red,{2**31},5",
    ]
    pattern = write(
        "log",
        [
            *malformed_lines,
            f" ada ,red,{2**31 - 1},5,unused",
            "ada,blue,+3,-5",
            ",red,-4,5",
        ],
    )
    assert write_user_scores(
        spark, pattern, str(output), error_log=f"{tmp_path}/errors"
    ) == {"parse_errors": 5}
    assert read_output_lines(output) == [
        "user: , total_score: -4",
        f"user: ada, total_score: {2**31 + 2}",
    ]
    assert Counter(
        json.loads(entry)["line"] for entry in read_output_lines(tmp_path / "errors")
    ) == Counter(malformed_lines)


def test_counts_parse_errors_when_all_lines_are_malformed(spark, write, output):
    assert write_user_scores(
        spark, write("log", ["junk", "more junk"]), str(output)
    ) == {"parse_errors": 2}
    assert read_output_lines(output) == []


def test_team_scores_use_exclusive_bounds_and_separate_repeated_dst_hour(
    spark, write, output
):
    start = parse_bound("2025-11-02-00-00")
    stop = parse_bound("2025-11-02-03-00")
    lines = [f"u,edge,1,{to_epoch_millis(bound)}" for bound in (start, stop)]
    for hour in (8, 9):
        lines += [
            f"u,t{team},{hour},{to_epoch_millis(datetime(2025, 11, 2, hour, tzinfo=UTC))}"
            for team in range(30)
        ]
    write_team_scores(spark, write("log", lines), str(output), start=start, stop=stop)
    partition_dirs = sorted(output.glob("window=*"))
    assert [partition_dir.name[-7:] for partition_dir in partition_dirs] == [
        "090000Z",
        "100000Z",
    ]
    for hour, partition_dir in zip((8, 9), partition_dirs, strict=True):
        assert len(list(partition_dir.glob("part-*"))) <= 3
        assert len(read_output_lines(partition_dir)) == 30
        assert (
            f"team: t0, total_score: {hour}, window_start: 2025-11-02 01:00:00.000"
            in read_output_lines(partition_dir)
        )


def test_game_logs_are_appended(spark, write, table):
    pattern = write("log", ["ada,red,1,5", "junk"])
    for _ in range(2):
        assert load_game_log(spark, pattern, table) == {"parse_errors": 1}
    assert_rows_equal(
        read_table(spark, table).drop("source_file"), [("ada", "red", 1, 5)] * 2
    )
    assert_rows_equal(
        read_table(spark, f"{table}_rejects").select("line"), [("junk",)] * 2
    )
