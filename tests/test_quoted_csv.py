"""Compare the regex-based CSV converter with a character-by-character reference parser."""

import json
import random
import re

import pyarrow.parquet as pq
import pytest

from pacetally.jobs.loaders import convert_csv, write_ndjson
from pacetally.operators import quoted_csv
from pacetally.plans.ingest import csv_to_ndjson
from pacetally.sources.archive import restored_id
from pacetally.sources.dataset import CSV_EXPORTS
from tests.awkward import generate_csv_text
from tests.support import assert_rows_equal, collect_sorted_rows, read_output_lines


def parse_records(text):
    """Yield each CSV record as a list of values, or ``None`` if its quoting is malformed."""
    state, values, is_malformed = "between", [], False
    for char in text.removeprefix("\ufeff") + "\n":
        if state == "between" and char not in "\r\n":
            state, values, is_malformed = "start", [""], False
        if state == "between":
            continue
        if state == "quoted":
            state, values[-1] = (
                ("closed", values[-1]) if char == '"' else (state, values[-1] + char)
            )
        elif char == '"' and state in ("start", "closed"):
            state, values[-1] = "quoted", values[-1] + '"' * (state == "closed")
        elif char == ",":
            state, values = "start", [*values, ""]
        elif char in "\r\n":
            state = "between"
            yield None if is_malformed else values
        else:
            state, is_malformed, values[-1] = (
                "plain",
                is_malformed or state == "closed",
                values[-1] + char,
            )
    if state == "quoted":
        yield None


def expected_lines(text):
    header, *records = list(parse_records(text)) or [None]
    for values in records:
        if header and values and len(values) <= len(header):
            line = json.dumps(
                dict(zip(header, values, strict=False)),
                ensure_ascii=False,
                separators=(",", ":"),
            )
            yield re.sub(
                r"\\(?:u(....)|.)",
                lambda escape: rf"\u{escape[1].upper()}" if escape[1] else escape[0],
                line,
            )


def test_archived_exports_match_reference_parser(spark, data_dir):
    exports = pq.read_table(CSV_EXPORTS.path(data_dir)).to_pylist()
    expected = [
        (export["export_id"], line)
        for export in exports
        for line in expected_lines(export["body"])
    ]
    assert_rows_equal(csv_to_ndjson(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 7, 60])
def test_conversion_is_independent_of_block_boundaries(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    texts = [generate_csv_text(rng) + generate_csv_text(rng) for _ in range(60)]
    for export_id, text in enumerate(texts):
        (tmp_path / f"an export é_{export_id}.csv").write_bytes(text.encode())
    converted_df = convert_csv(spark, f"{tmp_path}/*.csv", block_bytes).cache()
    expected = [
        (export_id, line)
        for export_id, text in enumerate(texts)
        for line in expected_lines(text)
    ]
    assert_rows_equal(
        converted_df.where("reason IS NULL").select(restored_id(), "json_line"),
        expected,
    )
    assert_rows_equal(
        converted_df, collect_sorted_rows(convert_csv(spark, f"{tmp_path}/*.csv"))
    )
    converted_df.unpersist()


@pytest.mark.parametrize("block_bytes", [3, 1000])
def test_oversized_unclosed_record_is_quarantined_in_same_chunks_for_any_block_size(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(quoted_csv, "PART_CHARS", 16)
    record = '2,"' + 'né ""x""\n' * 5
    (tmp_path / "a.csv").write_text(f"k,v\n1,2\n{record}")
    expected_chunks = [
        (None, record[start : start + 16], "unclosed_quote")
        for start in range(0, len(record), 16)
    ]
    converted_df = convert_csv(spark, str(tmp_path), block_bytes).drop("source_file")
    assert_rows_equal(
        converted_df, [('{"k":"1","v":"2"}', None, None), *expected_chunks]
    )


def test_long_field_does_not_cause_stack_overflow(spark, tmp_path):
    (tmp_path / "long.csv").write_text('note\n"' + 'line ""one""\n' * 100_000 + '"\n')
    (row,) = convert_csv(spark, str(tmp_path)).collect()
    assert json.loads(row.json_line) == {"note": 'line "one"\n' * 100_000}


def test_rejected_records_are_quarantined_with_their_reason(spark, tmp_path):
    # The malformed records are synthetic test data.
    (tmp_path / "a.csv").write_text('k,v,k\n1,2,3\n4\n1,2,3,4\n"1"x,2\n5,"open\n6\n')
    (tmp_path / "b.csv").write_text('"k"x\n7\n')
    write_ndjson(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ['{"k":"3","v":"2"}', '{"k":"4"}']
    rejects = {
        row["record"]: row["reason"]
        for row in map(json.loads, read_output_lines(tmp_path / "out_rejects"))
    }
    assert rejects == {
        "1,2,3,4": "too_many_fields",
        '"1"x,2': "text_after_quote",
        '5,"open\n6\n': "unclosed_quote",
        "7": "bad_header",
    }
