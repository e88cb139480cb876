"""Run a job or a named query. Durations are in minutes, and times are yyyy-MM-dd-HH-mm in Los Angeles time."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from pacetally.functions.times import MINUTE, SECOND, parse_bound
from pacetally.jobs import compaction, erasure, loaders, merges, scores, study, words
from pacetally.operators.csv_rows import (
    CALORIE_NEEDS,
    CODED_VALUES,
    FITNESS,
    SLEEP_NEEDS,
    CsvLayout,
)
from pacetally.plans.catalog import get_queries
from pacetally.session import build_session
from pacetally.sources.text_files import small_file_settings
from pacetally.streaming import (
    alerts,
    events,
    fitness,
    game_stats,
    heartbeats,
    leaderboard,
    messages,
    text,
    totals,
)
from pacetally.streaming.runner import CLOCK_TOLERANCE, POLL_INTERVAL, StreamRunner

LAYOUTS = {
    "fitness": FITNESS,
    "calorie-needs": CALORIE_NEEDS,
    "sleep-needs": SLEEP_NEEDS,
    "coded-values": CODED_VALUES,
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a dataset directory and write the result as Parquet, or show its first rows."""
    queries = get_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is named {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(output)


BATCH_JOBS: dict[str, Callable] = {
    "load-csv": loaders.load_csv,
    "load-mixed-csv": loaders.load_mixed_csv,
    "csv-to-ndjson": loaders.write_ndjson,
    "word-count": words.write_word_counts,
    "filtered-word-count": words.write_filtered_word_counts,
    "windowed-word-count": words.write_windowed_word_counts,
    "user-score": scores.write_user_scores,
    "hourly-team-score": scores.write_team_scores,
    "load-game-log": scores.load_game_log,
    "merge-fitness-uploads": merges.merge_fitness_uploads,
    "merge-coded-values": merges.merge_coded_values,
    "merge-game-logs": merges.merge_game_logs,
    "restate-team-scores": merges.restate_team_scores,
    "compact-table": compaction.compact_table,
    "erase-users": erasure.erase_users,
    "study-extract": study.export_study,
    "heartbeat": heartbeats.keep_clock_running,
    "query": run_query,
}
STREAMING_JOBS: dict[str, Callable] = {
    "leaderboard": leaderboard.keep_leaderboards,
    "team-panes": leaderboard.report_team_panes,
    "user-updates": leaderboard.report_user_totals,
    "paced-updates": leaderboard.report_with_heartbeats,
    "game-stats": game_stats.report_game_stats,
    "threshold-alerts": alerts.alert_on_totals,
    "window-threshold-alerts": alerts.alert_on_window_totals,
    "idle-teams": alerts.announce_idle_teams,
    "team-totals": totals.keep_team_totals,
    "sliding-team-totals": totals.keep_sliding_team_totals,
    "user-totals": totals.keep_user_totals,
    "top-users": totals.keep_top_users,
    "late-events": events.separate_late_events,
    "sessions": events.record_sessions,
    "decode-messages": messages.decode_messages,
    "archive-messages": messages.archive_messages,
    "feed-health": messages.monitor_feed,
    "publish-uploads": fitness.publish_uploads,
    "append-uploads": fitness.append_uploads,
    "load-messages": fitness.load_messages,
    "member-status": fitness.keep_member_status,
    "sleep-alerts": fitness.alert_on_short_sleep,
    "land-lines": text.land_lines,
    "publish-lines": text.publish_lines,
    "stream-word-count": text.count_words_per_window,
}


def minutes(value: str) -> timedelta:
    return float(value) * MINUTE


def seconds(value: str) -> timedelta:
    return float(value) * SECOND


def layout(name: str) -> CsvLayout:
    if name not in LAYOUTS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(LAYOUTS)}")
    return LAYOUTS[name]


_HELP_FORMATTER = argparse.RawDescriptionHelpFormatter
_ARGUMENT_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    datetime: {"type": parse_bound, "metavar": "yyyy-MM-dd-HH-mm"},
    CsvLayout: {"type": layout, "help": " | ".join(LAYOUTS)},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required job parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="pacetally", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=_HELP_FORMATTER,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if name in STREAMING_JOBS:
            _add_stream_arguments(subparser)
    query_summaries = (
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in get_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_summaries])
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    argument_options = _ARGUMENT_OPTIONS_BY_TYPE[
        next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    ]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **argument_options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            default=parameter.default,
            help="default: %(default)s",
            **argument_options,
        )


def _add_stream_arguments(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--checkpoint", required=True, help="shared folder from which the job resumes"
    )
    run_mode_group = subparser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--poll", type=seconds, default=POLL_INTERVAL, metavar="SECONDS"
    )
    run_mode_group.add_argument(
        "--drain",
        action="store_true",
        help="stop once the present input is done; can be resumed",
    )
    run_mode_group.add_argument(
        "--end-of-input",
        action="store_true",
        help="also write all that is still open, and end",
    )
    clock_slack_help = "how far rows may be out of the order of the topic's clock; default: %(default)s"
    subparser.add_argument(
        "--clock-slack",
        default=CLOCK_TOLERANCE,
        help=clock_slack_help,
        **_ARGUMENT_OPTIONS_BY_TYPE[timedelta],
    )
    subparser.add_argument("--topic-format", default="parquet")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("pacetally").setLevel(logging.INFO)
    spark = build_session(f"pacetally {job_name}")
    if job_name in BATCH_JOBS:
        BATCH_JOBS[job_name](spark, **options)
        return
    if end_of_input := options.pop("end_of_input"):
        options["poll"] = timedelta(0)
    runner_options = ("checkpoint", "drain", "poll", "clock_slack", "topic_format")
    runner = StreamRunner(
        spark, **{option: options.pop(option) for option in runner_options}
    )
    with small_file_settings(spark):
        STREAMING_JOBS[job_name](runner, **options)
        if end_of_input:
            runner.finish()
        else:
            runner.wait()
