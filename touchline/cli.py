"""Command-line interface: ``python -m touchline JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from touchline.catalog import JOBS
from touchline.operators.shaping import filter_by_match
from touchline.session import build_session
from touchline.streaming.jobs import SHUTDOWN, TriggerConfig

_JOB_KEYWORD_ARGS = ("out_dir", "store_dir", "now", "match_id", "force", "repair")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.match_id == "":
        parser.error("--match-id must not be empty")
    job = JOBS[args.job]
    job_params, arg_values = inspect.signature(job).parameters, vars(args)
    job_kwargs = {
        name: arg_values[name] for name in _JOB_KEYWORD_ARGS if name in job_params
    }
    for prefix in _streams(job):
        trigger_args = (
            arg_values[f"{prefix}{option}"]
            for option in ("batch_size", "follow", "flush_size")
        )
        job_kwargs[f"{prefix}pace"] = TriggerConfig(*trigger_args)
        if arg_values[f"{prefix}follow"] is not None:
            signal.signal(signal.SIGTERM, lambda *_: SHUTDOWN.set())

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.match_id is not None and "match_id" not in job_params:
        if "match_id" not in result_df.columns:
            parser.error(f"the result of {args.job} is not by match")
        result_df = filter_by_match(result_df, args.match_id)
    if args.save is None:
        result_df.show(args.rows, truncate=60)
    else:
        result_df.write.format(args.format).option("header", True).save(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Live match analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        add_arg = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        ).add_argument
        add_arg("data_dir", help="the folder of input tables")
        add_arg("--master", help="the Spark master, unless spark-submit sets it")
        add_arg("--match-id", help="keep one match only")
        add_arg("--rows", type=int, default=20, help="how many rows to show")
        add_arg(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new folder instead",
        )
        add_arg(
            "--format",
            choices=("parquet", "json", "csv"),
            default="parquet",
            help="for --save",
        )
        if "out_dir" in job_params:
            add_arg("--out-dir", help="where the job keeps its tables and progress")
        if "store_dir" in job_params:
            add_arg("--store-dir", help="report on the consumers of this store")
        if "force" in job_params:
            add_arg(
                "--force", action="store_true", help="rebuild even if history is lost"
            )
        if "repair" in job_params:
            add_arg(
                "--repair",
                action="store_true",
                help="count the days that have drifted again",
            )
        if "now" in job_params:
            add_arg(
                "--now",
                type=_parse_timestamp,
                default=datetime.now(UTC),
                help="default: the clock",
            )
        for prefix in _streams(job):
            flag_prefix = f"--{prefix.replace('_', '-')}"
            add_arg(
                f"{flag_prefix}batch-size",
                type=int,
                metavar="FILES",
                help="the most in a micro-batch",
            )
            add_arg(
                f"{flag_prefix}follow",
                type=_parse_seconds,
                metavar="SECONDS",
                help="keep running, this often",
            )
            add_arg(
                f"{flag_prefix}flush-size",
                type=int,
                default=job_params[f"{prefix}pace"].default.flush_size,
                metavar="RECORDS",
                help="for consumers of topics: the most of a partition in a flush",
            )
    return parser


def _streams(job: Callable) -> list[str]:
    """Return the prefix of each ``*pace`` parameter, e.g. 'match_', or '' for a single stream."""
    job_params = inspect.signature(job).parameters
    return [name.removesuffix("pace") for name in job_params if name.endswith("pace")]


def _parse_timestamp(text: str) -> datetime:
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
