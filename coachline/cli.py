"""Run any job by name: ``coachline JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import Observation

from coachline.catalog import Job, all_jobs
from coachline.execution import materialize
from coachline.session import build_session
from coachline.sources.csv import write_export
from coachline.sources.tables import write_table
from coachline.sources.violations import InvalidInput

_WRITERS = {"parquet": write_table, "csv": write_export}
_OPTION_HELP = {
    "out_dir": "folder for the job's exports, stored tables and progress; reuse it to replace or resume",
    "department": "only the reports of operations, maintenance or finance",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "bins": "most thresholds that the tree tries per numeric feature (default: %(default)s)",
    "edge_sample": "training rows from which those thresholds are proposed (default: %(default)s)",
    "report": "code or title of one report, such as I3.2 or route_profitability",
    "rules": "use the fixed rules even where a model could be fitted",
    "strict": "fail if there is any violation",
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run the job named in ``argv`` and return the exit code. ``jobs`` defaults to the full catalog."""
    jobs = jobs or all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coachline").setLevel(logging.INFO)
    options = {
        option.name: getattr(args, option.name)
        for option in _get_job_options(jobs[args.job])
    }
    if "observation" in inspect.signature(jobs[args.job]).parameters:
        options["observation"] = Observation()
    try:
        result_df = jobs[args.job](build_session(args.master), args.data_dir, **options)
    except InvalidInput as error:
        print(error, file=sys.stderr)
        return 1
    if "observation" in options:
        result_df = materialize(result_df)
        print(
            *(f"{name}: {value}" for name, value in options["observation"].get.items()),
            sep="\n",
        )
    if args.save:
        _WRITERS[args.format](result_df, args.save, args.job)
    else:
        result_df.show(truncate=40)
    return 0


def _get_job_options(job_func: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``, excluding keyword-only ones (Python API only)."""
    parameters = list(inspect.signature(job_func).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coachline", description="Analytics for a coach operator, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in jobs.items():
        description = inspect.getdoc(job_func)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result here instead of showing its first rows",
        )
        command.add_argument(
            "--format",
            choices=list(_WRITERS),
            default="parquet",
            help="format for --save",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for option in _get_job_options(job_func):
            flag = "--" + option.name.replace("_", "-")
            help_text = _OPTION_HELP.get(option.name, "default: %(default)s")
            if option.default is False:
                command.add_argument(flag, action="store_true", help=help_text)
            else:
                arg_type = str if option.default is None else type(option.default)
                command.add_argument(
                    flag, type=arg_type, default=option.default, help=help_text
                )
    return parser
