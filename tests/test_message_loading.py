"""Tests for loading JSON fitness messages from a broker. All member data and corrupt messages are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq

from pacetally.operators.csv_rows import FITNESS
from pacetally.sources.kafka import BROKER_RECORDS
from pacetally.sources.warehouse import read_table
from pacetally.streaming.fitness import load_messages
from pacetally.streaming.runner import StreamRunner
from tests.support import create_arrow_table, assert_rows_equal, timestamp_at

FIELD_VALUES = [7, "Zoë", "", None, "", 66, 150, None, -(2**63), 0, "2024-02-29"]
VALID_PAYLOAD = json.dumps(
    dict(zip(FITNESS.headings, FIELD_VALUES, strict=True))
).encode()
MESSAGES = {
    "loaded": [
        VALID_PAYLOAD,
        b" " + VALID_PAYLOAD + b"\n",
        b'{"Height": "x", "more": [{}], ' + VALID_PAYLOAD[1:],
    ],
    "bad_json": [
        *(VALID_PAYLOAD + suffix for suffix in (b"x", b"]", b",1", VALID_PAYLOAD)),
        *(
            VALID_PAYLOAD.replace(b"66", number)
            for number in (b"066", b"+66", b"NaN", b"66.", b"'66'")
        ),
        *(
            VALID_PAYLOAD.replace(b"Zo", text)
            for text in (b"\t", b"\xff", b'"', b"\\x")
        ),
        b"",
    ],
    "bad_value": [
        *(
            VALID_PAYLOAD.replace(b"66", number)
            for number in (b"66.0", b"6e1", b'"66"', b"true", b"[66]", b"%d" % 2**63)
        ),
        *(
            VALID_PAYLOAD.replace(b"2024", year)
            for year in (b"2023", b"0000", b" 2024")
        ),
        VALID_PAYLOAD.replace(b"Height", b"height"),
        b"null",
        b"[]",
    ],
}


def test_loads_custom_stream_once_and_dead_letters_invalid_messages_unchanged(
    spark, tmp_path, table
):
    (tmp_path / "broker").mkdir()
    payloads = [None, *(value for values in MESSAGES.values() for value in values)]
    headers = [{"key": "sender", "value": b"club"}]
    records = [
        (b"k", value, "fitness", 0, offset, timestamp_at(), headers)
        for offset, value in enumerate(payloads)
    ]
    for batch_id, batch in enumerate((records[::2], records[1::2])):
        pq.write_table(
            create_arrow_table(batch, BROKER_RECORDS.schema),
            tmp_path / f"broker/{batch_id}.parquet",
        )
        source_df = spark.readStream.schema(BROKER_RECORDS.schema).parquet(
            f"{tmp_path}/broker"
        )
        runner = StreamRunner(spark, f"{tmp_path}/checkpoint", drain=True)
        load_messages(
            runner,
            source_df,
            table,
            lambda writer: writer.format("orc").option("path", f"{tmp_path}/dead"),
        )
        runner.wait()

    expected_row = (
        7,
        "Zoë",
        "",
        None,
        None,
        66,
        150,
        None,
        -(2**63),
        0,
        date(2024, 2, 29),
    )
    assert_rows_equal(
        read_table(spark, table).select("source_offset", *FITNESS.columns),
        [(n, *expected_row) for n in (1, 2, 3)],
    )
    dead_letter_df = spark.read.orc(f"{tmp_path}/dead")
    assert not {"topic", "partition"} & set(dead_letter_df.columns)
    assert_rows_equal(
        dead_letter_df.selectExpr(
            "key", "value", "outcome", "headers[0].key", "string(headers[1].value)"
        ),
        [
            (b"k", value, outcome, "sender", outcome)
            for outcome in ("bad_json", "bad_value")
            for value in MESSAGES[outcome]
        ],
    )
