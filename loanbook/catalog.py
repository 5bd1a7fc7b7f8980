"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from loanbook.audits import jobs as audits
from loanbook.changes import jobs as changes
from loanbook.models import jobs as models
from loanbook.plans import (
    book_load,
    daily_close,
    mail_service,
    month_end_close,
    portfolio_analysis,
)
from loanbook.reports import jobs as reports
from loanbook.servicing import jobs as servicing
from loanbook.sources import jobs as sources
from loanbook.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


SECTIONS = {
    "End-to-end runs": _discover_jobs(
        book_load, daily_close, month_end_close, portfolio_analysis, mail_service
    ),
    "Import, export and SQL": _discover_jobs(sources),
    "Changes": _discover_jobs(changes),
    "Audits": _discover_jobs(audits),
    "Reports": _discover_jobs(reports),
    "Servicing": _discover_jobs(servicing),
    "Streams": _discover_jobs(streaming),
    "Models": _discover_jobs(models),
}

JOBS = {name: job for section in SECTIONS.values() for name, job in section.items()}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
