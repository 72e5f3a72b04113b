"""Command-line interface: ``python -m patentloom list | describe JOB | run JOB --data DIR``."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException

from patentloom.catalog import Job, jobs_by_subject
from patentloom.session import build_session
from patentloom.sources.files import flatten_nested, get_format_options, write_files


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_json_or_text(value: str):
    try:
        return json.loads(value)
    except json.JSONDecodeError as error:
        if value.lstrip().startswith(("{", "[")):
            raise ValueError(f"{value!r} is not valid JSON: {error}") from None
        return value


def _get_job_options(job: Job) -> dict:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patentloom", description="Patent analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser(
        "describe", help="show what a job does and its options"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    assignment_kwargs = dict(
        type=_parse_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data",
        required=True,
        action="append",
        help="a folder with input tables; may be repeated",
    )
    run_parser.add_argument(
        "--out", help="the folder in which the job saves and reuses its tables"
    )
    run_parser.add_argument(
        "--overwrite",
        action="store_true",
        help="rebuild saved tables instead of reusing them",
    )
    run_parser.add_argument(
        "--set",
        **assignment_kwargs,
        help="an option of the job, as JSON or as plain text",
    )
    run_parser.add_argument(
        "--export",
        help="a new folder for the result; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--format",
        default="parquet",
        help="the format of the export, such as parquet or csv.gz",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument("--conf", **assignment_kwargs, help="a Spark setting")
    return parser


def _run_job(job: Job, args: argparse.Namespace) -> None:
    options = {name: _parse_json_or_text(value) for name, value in args.set}
    if args.out:
        options["out_dir"] = args.out
    if args.overwrite:
        options["overwrite"] = True
    if unknown := sorted(set(options) - set(_get_job_options(job))):
        raise ValueError(
            f"{args.job} has no options {unknown}; it has {list(_get_job_options(job))}"
        )
    file_format, _, _ = get_format_options(args.format)
    result_df = job(build_session(args.master, dict(args.conf)), args.data, **options)
    if args.export is None:
        result_df.show(truncate=40)
    else:
        write_files(
            flatten_nested(result_df) if file_format == "csv" else result_df,
            args.export,
            args.format,
        )


def main(
    argv: Sequence[str] | None = None,
    subjects: Mapping[str, Mapping[str, Job]] | None = None,
) -> None:
    """Run the CLI on ``subjects`` (default: the patent jobs). User errors exit with status 2 and a one-line message."""
    subjects = subjects or jobs_by_subject()
    jobs = {
        name: job
        for subject_jobs in subjects.values()
        for name, job in subject_jobs.items()
    }
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for subject, subject_jobs in subjects.items():
            print(subject)
            for name, job in subject_jobs.items():
                print(f"  {name:<31}{inspect.getdoc(job).splitlines()[0]}")
    elif args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'patentloom list'")
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]), end="\n\n")
        for name, default in _get_job_options(jobs[args.job]).items():
            print(f"  {name} = {json.dumps(default)}")
    else:
        try:
            _run_job(jobs[args.job], args)
        except (ValueError, AnalysisException) as error:
            parser.error(str(error).splitlines()[0])
