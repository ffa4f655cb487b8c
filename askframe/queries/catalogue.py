"""CLI for listing and running the built-in jobs: `python -m askframe.queries [JOB DATA_DIR]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from askframe.queries import (
    answers,
    approximate,
    chunking,
    indexing,
    ingestion,
    learning,
    prompts,
    replies,
    retrieval,
    streams,
)
from askframe.session import create_cli_session

Job = Callable[[SparkSession, str], DataFrame]

# Ordered by pipeline stage.
JOB_MODULES = (
    ingestion,
    chunking,
    indexing,
    retrieval,
    approximate,
    learning,
    prompts,
    answers,
    replies,
    streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs (public functions) defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _format_job_list(topics: Sequence[ModuleType]) -> str:
    sections = []
    for module in topics:
        lines = [
            f"  {name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs(module).items()
        ]
        sections.append("\n".join([inspect.getdoc(module), *lines]))
    return "\n\n".join(sections)


def main(
    argv: Sequence[str] | None = None, topics: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the named job and show or save its result; without arguments, list the jobs."""
    jobs = {
        name: job for module in topics for name, job in discover_jobs(module).items()
    }
    parser = argparse.ArgumentParser(
        prog="askframe-job", description="Run a ready-made job, or list them all."
    )
    parser.add_argument(
        "job",
        nargs="?",
        help="the job to run; without one, every job is listed with its purpose",
    )
    parser.add_argument(
        "data_dir",
        nargs="?",
        help="the folder that holds the input tables as <table>.parquet",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are shown",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(_format_job_list(topics))
        return
    if args.job not in jobs:
        parser.error(
            f"there is no job named {args.job}; run without arguments for the list"
        )
    if args.data_dir is None:
        parser.error("a job needs the folder of the input tables")

    result = jobs[args.job](create_cli_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        result.show(truncate=80)
