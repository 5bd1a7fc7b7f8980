"""Tests for the jobs that build and publish reminders and summaries. All contact data is synthetic."""

from datetime import date, timedelta

import pytest
from loanbook.functions.templates import TemplateError
from loanbook.plans.mail_service import mail_service_run
from loanbook.servicing import jobs
from loanbook.sources.store import Store
from tests.helpers import (
    AS_OF,
    collect_rows,
    write_book,
)

DAYS_LEFT = [0, 6, 7, 13, 14, 59, 60]


@pytest.fixture
def due_book(tmp_path):
    """Write one loan per DAYS_LEFT value, each with a reminder sent three calendar days before AS_OF."""
    loan = {"user_id": 1, "status": "ongoing", "due_amount": 12345678.9}
    mail = {"user_id": 1, "status": "Success", "sent_at": AS_OF - timedelta(hours=49)}
    return write_book(
        tmp_path / "book",
        user_details=[{"user_id": 1, "user_email": "ana@mail.test"}],
        loans=[
            {**loan, "loan_id": n, "due_at": AS_OF + timedelta(n, 1)} for n in DAYS_LEFT
        ],
        mail_log=[{**mail, "mail_id": n, "loan_id": n} for n in DAYS_LEFT],
    )


def test_reminder_frequency_increases_near_due_date(spark, due_book):
    cadence = dict(
        collect_rows(jobs.reminder_cadence(spark, due_book), "due_in", "frequency_days")
    )
    assert [cadence[days] for days in DAYS_LEFT] == [1, 1, 3, 3, 7, 7, 14]
    outbox_df = jobs.reminder_outbox(spark, due_book, follow_cadence=True)
    assert sorted(collect_rows(outbox_df, "loan_id")) == [(0,), (6,), (7,), (13,)]


def test_reminder_body_is_rendered_from_custom_template(spark, due_book, tmp_path):
    template_path = tmp_path / "own.txt"
    template_path.write_text(
        "Olá ${user_name} (${user_id}, ${user_email}):\n$$${due_amount}\n", "utf-8"
    )
    outbox_df = jobs.reminder_outbox(
        spark, due_book, template=str(template_path), fallback="cliente"
    )
    assert outbox_df.first().body == "Olá cliente (1, ana@mail.test):\n$12345678.90"


@pytest.mark.parametrize("job", [jobs.reminder_outbox, jobs.summary_outbox])
def test_unknown_placeholder_raises_before_writing_output(
    spark, due_book, tmp_path, job
):
    template_path = tmp_path / "own.txt"
    template_path.write_text("${password}")
    with pytest.raises(TemplateError, match="password"):
        job(spark, due_book, tmp_path / "out", template=str(template_path))
    assert not (tmp_path / "out").exists()


def test_reminder_outbox_is_idempotent_per_run_date(spark, due_book, tmp_path):
    for as_of in (AS_OF, AS_OF, AS_OF + timedelta(days=2)):
        jobs.reminder_outbox(spark, due_book, tmp_path, as_of=as_of)
    daily_counts_df = Store(spark, tmp_path).read("outbox").groupBy("run_date").count()
    assert dict(collect_rows(daily_counts_df)) == {
        date(2024, 1, 25): 7,
        date(2024, 1, 27): 6,
    }
