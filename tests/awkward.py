"""A small edge-case dataset. All of it is synthetic test data, including the deliberately corrupted lines.

It covers cases that are rare in typical data: timestamps one microsecond from each boundary, an event with hundreds of
duplicates, totals that change sign, centuries of clock skew, extreme numeric values and misplaced byte-order marks.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pacetally.functions.times import to_epoch_millis
from pacetally.operators.csv_rows import (
    CALORIE_NEEDS,
    CODED_VALUES,
    FITNESS,
    SLEEP_NEEDS,
)
from pacetally.sources import dataset
from tests.support import create_arrow_table, timestamp_at

BOM = "\ufeff"
USERS = [
    "ada",
    "Ada",
    "ada ",
    "",
    "\uff5a",
    "\U0001d49c",
    "bo: b",
    *(f"user{i}" for i in range(12)),
]
TEAMS = ["red", "Red", "", "\uff5a", "\U0001d49c", "blue", "green"]
SCORES = [0, 1, 3, 7, 19, 60, 100, -1, -250, 900, 5000, -5000, -7000, 12000]
NUMBERS = [
    "",
    "+7",
    "-0",
    "007",
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "\u0667",
    "NULL",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
DATES = [
    "",
    "2024-02-29",
    "2025-02-29",
    "2025-1-05",
    "2025-01-05 ",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "x",
]
NAMES = [
    "",
    'O"Neil',
    "back\\slash",
    "tab\there",
    "bell\x07",
    "\U0001f3c3",
    " padded ",
    f"{BOM}marked",
    "a\u2028b",
]


def write_dataset(output_dir: Path, *, empty: bool = False) -> str:
    """Write every table as Parquet and return the output directory. If ``empty`` is set, the tables have no rows."""
    rng = random.Random(7)
    tables = {
        dataset.GAME_EVENTS: _generate_game_events(rng),
        dataset.GAME_MESSAGES: _generate_messages(rng),
        dataset.GAME_LOG_LINES: _generate_log_lines(rng),
        dataset.PLAYER_LABELS: [
            ("ada", True, False),
            ("", True, True),
            ("user1", False, False),
            ("gone", True, False),
        ],
        dataset.FITNESS_FILES: _generate_uploads(rng),
        dataset.FITNESS_DAYS: _generate_records(rng),
        dataset.CALORIE_NEED_LINES: _calorie_needs_rows(),
        dataset.SLEEP_NEED_LINES: _sleep_needs_rows(),
        dataset.CODED_VALUE_LINES: _generate_coded_values(rng),
        dataset.CSV_EXPORTS: [
            (i - 3, "same.csv", generate_csv_text(rng)) for i in range(40)
        ],
        dataset.TEXT_LINES: _generate_text_lines(rng),
        dataset.DOCUMENTS: [
            (1, None, "a"),
            (2, "12 34", "b"),
            (3, "to be or not to be", None),
            (4, "To to", ""),
        ],
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table([] if empty else rows, table.schema),
            table.path(str(output_dir)),
        )
    return str(output_dir)


def generate_csv_text(rng: random.Random) -> str:
    """Generate CSV file contents with a mix of valid and malformed quoting."""
    fields = [
        "a",
        "b",
        "a",
        "",
        " ",
        '""',
        '"x,y"',
        '"q""q"',
        '"1\n2\r\n\r3"',
        'i"n',
        "\\",
        "\x1f\t",
        "\U0001f3c3",
    ]
    malformed_fields = ['"late"r', '"', '"""']
    text = rng.choice(["", "", BOM, "\n"])
    for record_index in range(rng.randrange(9)):
        num_fields = rng.randint(1, 4) if record_index else 3
        values = (
            rng.choice(malformed_fields if rng.random() < 0.05 else fields)
            for _ in range(num_fields)
        )
        text += ",".join(values) + rng.choice(["\n", "\r", "\r\n", "\n\n"])
    return text if rng.random() < 0.5 else text.rstrip("\r\n")


def _random_boundary_offset(
    rng: random.Random, minutes: list[int], tick: timedelta
) -> timedelta:
    return timedelta(minutes=rng.choice(minutes)) + tick * rng.choice(
        [0, 0, 0, 1, -1, 999, 1000, 1001, 30_000]
    )


def _generate_plays(rng: random.Random, tick: timedelta) -> list[tuple]:
    events = []
    for event_id in rng.sample(range(-1000, 1000), 700):
        event_time = timestamp_at() + _random_boundary_offset(
            rng, [*range(0, 240, 5), 1, 61, 1920, 1980, 2040, 12000], tick
        )
        received_at = event_time + _random_boundary_offset(
            rng, [0, 0, 0, 0, 0, -30, 5, 10, 20, 60, 120, 175, 180, 3000], tick
        )
        user, team = (
            names[0] if rng.random() < 1 / 3 else rng.choice(names)
            for names in (USERS, TEAMS)
        )
        events += [
            (event_id, user, team, rng.choice(SCORES), event_time, received_at)
        ] * rng.choice([1, 1, 1, 1, 2, 3])
    events += [(1001, "ada", "blue", 70, timestamp_at(30), timestamp_at(31))] * 300
    events += [
        (2000 + i, "ada", TEAMS[i % 2], 40, timestamp_at(90), timestamp_at(90))
        for i in range(200)
    ]
    for i, year in enumerate([1900, 1969, 2001, 2300, 9000]):
        events.append(
            (
                1100 + i,
                "user3",
                "green",
                2**31 - 1,
                datetime(year, 12, 31, 23, 58, tzinfo=UTC),
                timestamp_at(2),
            )
        )
    return events


def _generate_game_events(rng: random.Random) -> list[tuple]:
    valid_fields = ("ada", "red", 5, timestamp_at(10))
    rows_with_nulls = [
        (1200 + i, *valid_fields[:i], None, *valid_fields[i + 1 :], timestamp_at(11))
        for i in range(4)
    ]
    return _generate_plays(rng, timedelta(microseconds=1)) + rows_with_nulls


def _malformed_log_lines() -> list[str]:
    now = to_epoch_millis(timestamp_at(5))
    bounds = [28_800_000, 4_102_473_600_000, 1_762_066_800_000, 1_762_156_800_000]
    return [
        *(
            "",
            " ",
            ",,,",
            "a,b,1",
            f",,1,{now}",
            f"{BOM}ada,red,1,{now}",
            f'"a,b",red,1,{now}',
        ),
        *(
            f"\t ada\x01,\u00a0red\x00, +4 ,\x1f{now}\x0b,more,fields",
            f"a,b,{2**31},{now}",
            f"a,b,{-(2**31)},{now}",
        ),
        *(f"ada,red,{number},{now}" for number in NUMBERS),
        *(f"ada,red,2,{number}" for number in NUMBERS),
        *(f"edge,edge,1,{bound + offset}" for bound in bounds for offset in (-1, 0, 1)),
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    events = _generate_plays(rng, timedelta(milliseconds=1))
    lines = [
        f"{user},{team},{score},{to_epoch_millis(event_time)}"
        for _, user, team, score, event_time, _ in events
    ]
    return [
        (i, rng.choice(["a", "b/c", "seed"]), line)
        for i, line in enumerate(lines + _malformed_log_lines())
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = [
        (
            event_id,
            received_at,
            to_epoch_millis(event_time),
            f"{user},{team},{score},{to_epoch_millis(event_time)}",
        )
        for event_id, user, team, score, event_time, received_at in _generate_plays(
            rng, timedelta(milliseconds=1)
        )
    ]
    payloads = [None, *_malformed_log_lines()]
    messages += [
        (3000 + i, timestamp_at(6), to_epoch_millis(timestamp_at(5)), payload)
        for i, payload in enumerate(payloads)
    ]
    timestamps = [
        None,
        -(2**63),
        2**63 - 1,
        -62_135_596_800_001,
        -1,
        253_402_300_800_000,
    ]
    return messages + [
        (4000 + i, timestamp_at(7, microseconds=1), millis, "ada,red,9,1")
        for i, millis in enumerate(timestamps)
    ]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        if rng.random() < 0.15:
            return rng.choice(
                [
                    "",
                    ",,,",
                    " ",
                    FITNESS.header,
                    FITNESS.header.lower(),
                    f"1,x{FITNESS.header}",
                    BOM,
                ]
            )
        fields = [
            str(rng.randrange(5)),
            "Ann",
            "Lee",
            "F",
            "1990-01-01",
            "60",
            "130",
            "8",
            "2000",
            "300",
        ]
        fields.append(f"2025-0{rng.randint(1, 3)}-0{rng.randint(1, 3)}")
        for position, data_type in enumerate(FITNESS.types.values()):
            if rng.random() < 0.08:
                fields[position] = rng.choice(
                    {"bigint": NUMBERS, "date": DATES, "string": NAMES}[data_type]
                )
        return ",".join(fields[: rng.choice([11] * 8 + [1, 10])]) + rng.choice(
            [""] * 8 + [",,", ",surplus"]
        )

    bodies = ["", BOM, "\n", "\r\n\r", f"{BOM}{BOM}1"]
    for _ in range(12):
        text = "".join(
            generate_line() + rng.choice(["\n", "\r", "\r\n"]) for _ in range(25)
        )
        bodies.append(rng.choice(["", BOM]) + text + rng.choice(["", generate_line()]))
    bodies += bodies[-3:] + bodies[:2]
    return [
        (i - 2, "same.csv", timestamp_at(rng.randrange(4)), body)
        for i, body in enumerate(bodies)
    ]


def _generate_records(rng: random.Random) -> list[tuple]:
    def generate_reading(baseline: int) -> int | None:
        return (
            rng.choice([None, 0, -3, 10**12])
            if rng.random() < 0.1
            else baseline + rng.randint(-2, 2)
        )

    birth_dates = [
        date(2008, 2, 29),
        date(1980, 2, 1),
        None,
        date(2060, 1, 1),
        date(1900, 1, 1),
        date(1, 1, 1),
    ]
    records = []
    for record_id in rng.sample(range(-500, 500), 900):
        member_id = rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 5, None])
        day = (
            None
            if rng.random() < 0.02
            else date(2024, 12, 20) + timedelta(days=rng.randrange(80))
        )
        profile = [
            "Ann",
            "Lee",
            "MF"[(member_id or 0) % 2],
            birth_dates[member_id or 0],
            66,
        ]
        if rng.random() < 0.2:
            profile = rng.choice(
                [
                    [None] * 5,
                    ["", "Lee", "f", birth_dates[1], 0],
                    [*profile[:4], generate_reading(66)],
                ]
            )
        records.append(
            (
                record_id,
                member_id,
                *profile,
                *map(generate_reading, (150, 5, 2000, 300)),
                day,
                timestamp_at(rng.randrange(5)),
            )
        )
    return records


def _calorie_needs_rows() -> list[tuple]:
    lines = [
        f"{BOM}M,17,17,1,2,3",
        CALORIE_NEEDS.header,
        "M,9,2,4,5,6",
        "F,40,50,,8,9",
        "F,-99,-1,+1,02,3,,",
    ]
    return list(
        enumerate(
            [
                *lines,
                f"M,0,{2**63 - 1},7,8,9",
                "F,44,45,1,1,1,1",
                "F,45,45,5,5,5",
                ",0,99,1,1,1",
            ],
            1,
        )
    )


def _sleep_needs_rows() -> list[tuple]:
    lines = [
        f"{BOM}Teen,13,16,8,10",
        SLEEP_NEEDS.header,
        "Short,17,17,6",
        ",17,44,7,3,,",
        "Bad,0,0.5,1,2",
        ",,,,",
    ]
    return list(enumerate([*lines, f"{BOM}Any,{-(2**63)},1000,6,6", ""], 1))


def _generate_coded_values(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        if rng.random() < 0.1:
            header = CODED_VALUES.header
            return rng.choice(
                ["", ",", BOM, header, f"x{header}y", "1", "1,a,2,2025-01-01,5"]
            )
        field_choices = (
            ["01", "1", "", f"{BOM}1"],
            ["a", "A", ""],
            NAMES,
            ["2025-01-01"] * 6 + DATES,
        )
        return ",".join(map(rng.choice, field_choices))

    bom_line = f"{BOM}1,a,first,9999-12-31"
    first_rows = [(-1, "x", bom_line), (-2, "y", BOM + bom_line), (-3, "z", bom_line)]
    return first_rows + [(i, rng.choice("xyz"), generate_line()) for i in range(300)]


def _generate_text_lines(rng: random.Random) -> list[tuple]:
    words = ["Flourish", "flourish", "stomach", "stomachs", "it's", "a_b", "x1y"]
    words += ["e\u0301e", "\U0001d49c\uff5a", "\uff5a"]
    words += ["\U0001d49c", "Ωμέγα", "\u00a0", BOM, "\t", "42", "\U0001f3c3", "\x00"]
    lines = ["", " \x01", "\u00a0", "long " * 3000] + ["same line"] * 100
    lines += [" ".join(rng.choices(words, k=rng.randrange(6))) for _ in range(200)]
    arrival_minutes = [0, 10, 20, 40]
    return [
        (
            i,
            rng.choice("pqr"),
            timestamp_at()
            + _random_boundary_offset(rng, arrival_minutes, timedelta(microseconds=1)),
            line,
        )
        for i, line in enumerate(lines)
    ]
