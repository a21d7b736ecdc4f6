"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Mapping, Sequence

from loreloom.jobs import Job, all_jobs
from loreloom.session import build_session
from loreloom.sources.datasets import CSV, JSON_LINES, PARQUET, Dataset

RESULT_FORMATS = {"parquet": PARQUET, "json": JSON_LINES, "csv": CSV}

_PARSERS = {int: int, float: float, list: json.loads, dict: json.loads}

# Help text for options shared across jobs.
_OPTION_HELP = {
    "data_dir": "the folder of the raw tables",
    "output_dir": "where to store results, reports and quarantine; by default a new folder under spark.checkpoint.dir",
    "store_dir": "the folder of a collection store",
    "provider": "the embedding plug-in",
    "index_dir": "the folder of a vector index, which is built or refreshed as needed",
    "max_records": "the most records of a CSV file that its chunk holds; 0 for all",
    "max_frames": "the most frames of a recording that are read; 0 for all",
    "commits": "publish the work in this many shares, so that a stop loses at most one",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
    "files_per_batch": "the most input files that one batch takes",
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    help_parts = [
        _OPTION_HELP.get(parameter.name),
        arg_type in (list, dict) and "as JSON",
        parameter.default not in (None, parameter.empty) and "default: %(default)s",
    ]
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=parameter.default is parameter.empty,
        default=parameter.default,
        help="; ".join(filter(None, help_parts)),
        **(
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": _PARSERS.get(arg_type, str)}
        ),
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, which defaults to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="loreloom", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in (jobs or all_jobs()).items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job_fn).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="publish the returned rows here instead of showing the first ones",
        )
        subparser.add_argument(
            "--result-format", choices=RESULT_FORMATS, default="parquet"
        )
        subparser.add_argument(
            "--refuse-empty",
            action="store_true",
            help="fail instead of publishing no rows",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(function=job_fn)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loreloom").setLevel(logging.INFO)
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    job_fn = options.pop("function")
    result_dir, result_format, refuse_empty = map(
        options.pop, ("result_dir", "result_format", "refuse_empty")
    )
    spark = build_session(
        f"loreloom {name}",
        settings=dict(item.split("=", 1) for item in options.pop("conf")),
    )
    result_df = job_fn(spark, **options)
    if result_dir is None:
        result_df.show()
    else:
        dataset = Dataset(spark, result_dir, RESULT_FORMATS[result_format])
        print(dataset.write(result_df, allow_empty=not refuse_empty).path)
