"""CLI for the corpus jobs: ``python -m seatwise.llm JOB DATA_DIR [--save PATH]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from seatwise.llm import queries
from seatwise.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="seatwise.llm", description="Corpus preparation on Apache Spark."
    )
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    args = parser.parse_args(argv)

    result_df = JOBS[args.job](build_session(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
