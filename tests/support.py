"""Helpers that build input rows and compare results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacetally.sources.dataset import GAME_EVENTS

BASE_TIME = datetime(2025, 11, 1, tzinfo=UTC)


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``BASE_TIME``, which is aligned to a boundary of every fixed window."""
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = GAME_EVENTS.schema
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows into a sorted list of tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns), strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, comparing non-float values before floats."""

    def sort_key(row: tuple) -> list[tuple]:
        exact_keys = [
            (value is None, None if isinstance(value, float) else value)
            for value in row
        ]
        return exact_keys + [
            (False, value) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected_rows = sort_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        len(left) == len(right) and all(map(values_equal, left, right))
        for left, right in zip(actual_rows, expected_rows, strict=True)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}\nextra: {list(extra)[:5]}\nmissing: {list(missing)[:5]}"
        )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all Spark part files under a directory."""
    return sorted(
        line
        for file in output_dir.rglob("part-*")
        for line in file.read_text().split("\n")[:-1]
    )


def make_game_events(plays: Iterable[tuple], first_id: int = 1) -> list[tuple]:
    """Build game events from ``(user, team, score, event_time)`` tuples.

    An optional fifth value sets ``received_at``, which defaults to ``event_time``.
    """
    return [
        (event_id, *play[:4], play[-1]) for event_id, play in enumerate(plays, first_id)
    ]
