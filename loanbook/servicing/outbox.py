"""Render messages and queue them in the ``outbox`` table for a mail relay to send.

Writes are idempotent: each job and run date maps to one release, and a committed release is never
rewritten. This prevents duplicates and changes to messages the relay may already have read.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import format_money
from loanbook.functions.templates import render
from loanbook.functions.times import day_of
from loanbook.parallel import run_in_parallel
from loanbook.reports import defaults, issuance
from loanbook.sources.exports import write_export
from loanbook.sources.store import Store

OUTBOX = "outbox"
REMINDER, SUMMARY = "reminder", "summary"

MESSAGE_COLUMNS = {
    "loan_id": "long",
    "user_id": "long",
    "recipient": "string",
    "subject": "string",
    "body": "string",
    "attachments": "string",
}

REMINDER_SUBJECT = "Loan Payment Reminder"
SUMMARY_SUBJECT = "Weekly Loan Operations Summary"
YEARLY_REPORT = "overall_summary"
MONTHLY_REPORT = "overall_summary_monthly"

TEAM_NAME = "Operations"
TEAM_EMAIL = "ops@lender.test"
MISSING_VALUE_TEXT = "n/a"


@dataclass(frozen=True)
class Wording:
    """A message template and its fallback text for missing values."""

    template: str
    fallback: str = MISSING_VALUE_TEXT

    @classmethod
    def load(
        cls, job: str, path: str | None = None, fallback: str = MISSING_VALUE_TEXT
    ) -> "Wording":
        """Read the UTF-8 template file at ``path``, or the default template for ``job``."""
        file = (
            Path(path)
            if path
            else resources.files(__package__) / "templates" / f"{job}.txt"
        )
        return cls(file.read_text(encoding="utf-8").removesuffix("\n"), fallback)


def build_reminder_messages(upcoming: DataFrame, wording: Wording) -> DataFrame:
    """Build one message per upcoming payment, quoting the amount due before partial payments."""
    fields = {
        **{name: F.col(name) for name in ("user_id", "user_name", "user_email")},
        "due_amount": format_money("due_amount"),
        "due_date": day_of("due_at"),
    }
    return upcoming.select(
        "loan_id",
        "user_id",
        F.col("user_email").alias("recipient"),
        F.lit(REMINDER_SUBJECT).alias("subject"),
        render(wording.template, fields, wording.fallback).alias("body"),
    )


def build_summary_message(
    activity: DataFrame,
    run_date: date,
    wording: Wording,
    team_name: str = TEAM_NAME,
    team_email: str = TEAM_EMAIL,
) -> DataFrame:
    """Build the operations team's summary message from a single row of recent activity."""
    fields = {
        "Recipient": F.lit(team_name),
        "user_email": F.lit(team_email),
        "date": F.lit(run_date),
        "loan_issued": F.col("loan_issued"),
        "total_amount_issued": format_money("total_issued_amount"),
        "loan_paid": F.col("loan_paid"),
        "amount_paid": format_money("total_paid_amount"),
    }
    return activity.select(
        F.lit(team_email).alias("recipient"),
        F.lit(SUMMARY_SUBJECT).alias("subject"),
        render(wording.template, fields, wording.fallback).alias("body"),
        F.lit(f"{YEARLY_REPORT},{MONTHLY_REPORT}").alias("attachments"),
    )


def build_summary_reports(
    borrowers: DataFrame, loans: DataFrame
) -> dict[str, DataFrame]:
    """Build the yearly and monthly reports, keyed by attachment name. Each is a single file."""
    yearly = defaults.status_summary(
        defaults.status_totals(borrowers, loans, ["years"])
    )
    return {
        YEARLY_REPORT: yearly.coalesce(1).orderBy(F.asc_nulls_last("years")),
        MONTHLY_REPORT: issuance.monthly_profitability(issuance.monthly_totals(loans)),
    }


def is_queued(store: Store, job: str, run_date: date) -> bool:
    """Return whether the job's run for ``run_date`` has been committed."""
    return store.find(_run_label(job, run_date)) is not None


def enqueue_messages(
    store: Store,
    job: str,
    run_date: date,
    messages: DataFrame,
    attachments: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the attachments as CSV and then the messages, unless the run is already committed."""
    if is_queued(store, job, run_date):
        return
    input_columns = messages.columns
    rows = messages.select(
        F.lit(run_date).alias("run_date"),
        F.lit(job).alias("job"),
        *[
            name if name in input_columns else F.lit(None).cast(data_type).alias(name)
            for name, data_type in MESSAGE_COLUMNS.items()
        ],
    )
    reports = attachments or {}
    with store.release(_run_label(job, run_date)) as release:
        run_in_parallel(
            store.spark, lambda n: write_export(reports[n], release.path(n)), reports
        )
        release.add(OUTBOX, rows)


def read_queued_messages(store: Store, job: str, run_date: date) -> DataFrame:
    """Read a committed run's messages from the outbox."""
    return store.find(_run_label(job, run_date)).added(OUTBOX)


def _run_label(job: str, run_date: date) -> str:
    return f"{job}-{run_date}"
