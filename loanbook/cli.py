"""Run a job from the command line. Options are derived from the job function's parameters."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from loanbook.catalog import SECTIONS, Job, get_job_summary
from loanbook.session import build_session
from loanbook.sources.exports import FORMAT_OPTIONS, write_export

CONVERTERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    dict: json.loads,
}

Sections = dict[str, dict[str, Job]]


def main(argv: Sequence[str] | None = None, sections: Sections = SECTIONS) -> None:
    """Run the job specified in ``argv``, then show or save its result."""
    jobs = {name: job for section in sections.values() for name, job in section.items()}
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    if name == "list":
        print(_format_job_overview(sections, max(map(len, jobs))))
        return
    master = options.pop("master")
    num_rows = options.pop("show")
    output_dir = options.pop("save")
    file_format = options.pop("save_as")
    result = jobs[name](build_session(master), **options)
    if output_dir:
        write_export(result, output_dir, file_format)
    else:
        result.show(num_rows, truncate=False)


def _format_job_overview(sections: Sections, width: int) -> str:
    return "\n\n".join(
        "\n".join(
            [
                title,
                *(
                    f"  {name:{width}}  {get_job_summary(job)}"
                    for name, job in jobs.items()
                ),
            ]
        )
        for title, jobs in sections.items()
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanbook",
        description="Run a job on a loan book. @FILE reads further arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    subparsers.add_parser("list", help="name all jobs and say what they do")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name, description=inspect.getdoc(job).replace("``", "`")
        )
        _add_job_options(job_parser, job)
        group = job_parser.add_argument_group("session and result")
        group.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        group.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        group.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        group.add_argument("--save-as", choices=FORMAT_OPTIONS, default="parquet")
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": CONVERTERS.get(param_type, param_type)}
        if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, **kwargs)
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **kwargs
            )
