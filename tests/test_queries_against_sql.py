"""Check that every query with reference SQL returns the same rows as DuckDB."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from pacetally.plans.catalog import get_queries, get_reference_sql
from pacetally.session import configured
from pacetally.streaming import replay
from pacetally.streaming.runner import StreamRunner
from tests.support import assert_matches_sql

QUERIES = [
    pytest.param(query, id=name)
    for name, query in get_queries().items()
    if get_reference_sql(query)
]


class CrashBeforeCommitRunner(StreamRunner):
    """Simulate a crash between writing the first micro-batch and committing it to the checkpoint, then restart."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._restarts = []

    def _start(self, *args, **kwargs):
        self._restarts.append(partial(super()._start, *args, **kwargs))
        self._restarts[-1]()

    def catch_up(self):
        super().catch_up()
        if self._restarts:
            self.stop()
            for commit_file in Path(urlparse(self.checkpoint).path).glob("*/commits/*"):
                commit_file.unlink()
            while self._restarts:
                self._restarts.pop()()


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_typical_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, get_reference_sql(query))


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_edge_cases_with_non_utc_timezone_and_stream_crashes(
    spark, awkward_dir, query, monkeypatch
):
    monkeypatch.setattr(replay, "StreamRunner", CrashBeforeCommitRunner)
    with configured(spark, {"spark.sql.session.timeZone": "Australia/Lord_Howe"}):
        assert_matches_sql(
            query(spark, awkward_dir), awkward_dir, get_reference_sql(query)
        )
