"""Tests for loading CSV files with different headers. The malformed records are synthetic."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from pacetally.jobs.loaders import load_mixed_csv
from pacetally.plans.ingest import load_mixed_exports
from pacetally.sources.warehouse import read_table, redefine_table
from tests.support import assert_rows_equal, run_sql, collect_sorted_rows


def parse_records(body: str) -> list[list[str] | None]:
    """Parse CSV text character by character, returning each record's fields, or None if its quoting is malformed."""
    records = []
    fields = [""]
    state = "start"
    is_malformed = False
    for char in body.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char in "\r\n":
            if fields != [""] or state != "start":
                records.append(None if is_malformed else fields)
            fields, state, is_malformed = [""], "start", False
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + char * (state == "closed")
        else:
            state, is_malformed, fields[-1] = (
                "plain",
                is_malformed or state == "closed",
                fields[-1] + char,
            )
    return records + [None] * (state == "quoted")


def infer_type(text: str) -> str:
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return "bigint"
    try:
        return "date" if date.fromisoformat(text).isoformat() == text else "string"
    except ValueError:
        return "string"


def test_inferred_columns_match_reference_parser(spark, data_dir):
    file_counts, value_types, row_count = Counter(), defaultdict(list), 0
    for (body,) in collect_sorted_rows(
        run_sql(data_dir, "SELECT body FROM csv_exports")
    ):
        header, *records = parse_records(body) or [None]
        file_counts.update(set(header or []))
        for record in records:
            if header and record and len(record) <= len(header):
                row_count += 1
                for name, text in dict(zip(header, record)).items():
                    value_types[name] += [infer_type(text)] * (text != "")
    column_types = {
        name: value_types[name][0] if len(set(value_types[name])) == 1 else "string"
        for name in file_counts
    }
    expected = [
        (name, column_types[name], count, len(value_types[name]), row_count)
        for name, count in file_counts.items()
    ]
    assert_rows_equal(load_mixed_exports(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [12, 1000])
def test_columns_are_matched_by_exact_name(spark, tmp_path, table, block_bytes):
    (tmp_path / "1.csv").write_text(
        'id,day,id\n1,2024-02-29,+2\n3\n1,2,3,4\n"open\nto,the\nend'
    )
    (tmp_path / "2.csv").write_text(
        '\ufeff"a.b`",ID,id\n2023-02-29,9223372036854775808,\n'
    )
    (tmp_path / "3.csv").write_text(",source_file")
    (tmp_path / "4.csv").write_text('"bad"header\n5\n')
    load_mixed_csv(spark, f"{tmp_path}/*.csv", table, block_bytes)
    assert_rows_equal(
        read_table(spark, f"{table}_columns"),
        [
            ("", "string", 1, 0, "unnamed", 3),
            ("ID", "string", 1, 1, "ID", 3),
            ("a.b`", "string", 1, 1, "a_b_", 3),
            ("day", "date", 1, 1, "day", 3),
            ("id", "bigint", 2, 2, "id_2", 3),
            ("source_file", "string", 1, 0, "source_file_2", 3),
        ],
    )
    expected_rows = [
        (2, date(2024, 2, 29), None),
        (3, None, None),
        (None, None, "2023-02-29"),
    ]
    assert_rows_equal(
        read_table(spark, table).select("id_2", "day", "a_b_"), expected_rows
    )
    expected_rejects = [("1,2,3,4",), ('"open\nto,the\nend',), ('"bad"header',), ("5",)]
    assert_rows_equal(
        read_table(spark, f"{table}_rejects").select("record"), expected_rejects
    )


def test_schema_change_replaces_table_only_after_successful_write(spark, table):
    redefine_table(spark.range(2), table)
    with pytest.raises(PySparkException):
        redefine_table(
            spark.range(2).select(raise_error("stopped").cast("string").alias("name")),
            table,
        )
    assert_rows_equal(read_table(spark, table), [(0,), (1,)])
    redefine_table(spark.range(1).select(lit("ada").alias("name")), table)
    assert_rows_equal(read_table(spark, table), [("ada",)])
