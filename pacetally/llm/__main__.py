"""Apply one corpus operator, with its production settings, to a dataset folder and write the result as Parquet."""

import argparse

from pacetally.llm import queries
from pacetally.session import build_session

JOBS = {
    "benchmark-leaks": queries.benchmark_leaks,
    "nearest-embeddings": queries.nearest_embeddings,
    "strip-boilerplate": queries.texts_without_boilerplate,
    "license-report": queries.license_report,
    "token-counts": queries.token_counts,
    "duplicate-groups": queries.duplicate_groups,
    "packed-pieces": queries.packed_pieces,
    "quality-scores": queries.quality_scores,
    "toxicity-scores": queries.toxicity_scores,
    "archived-pages": queries.archived_pages,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pacetally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"pacetally {args.job}"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
