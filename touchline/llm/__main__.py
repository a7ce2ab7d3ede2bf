"""CLI for the corpus jobs: ``python -m touchline.llm JOB DATA_DIR [--save FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from touchline.llm.queries import JOBS
from touchline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="touchline.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
    args = parser.parse_args(argv)
    result_df = args.job(build_session(args.master), args.data_dir)
    if args.save is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(args.save)


if __name__ == "__main__":
    main()
