"""Servicing jobs. Each reads the loan book in ``data_dir``; the outbox is stored in ``out_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanbook.policy import LOOKBACK_DAYS, MAIL_INTERVAL_DAYS, resolve_business_time
from loanbook.reports.timeline import recent_activity
from loanbook.servicing import delivery, outbox, reminders
from loanbook.servicing.outbox import REMINDER, SUMMARY, Wording
from loanbook.sources.book import Book
from loanbook.sources.store import Store


def payments_due(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """List upcoming payments with contact details and days until due."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return reminders.payments_due(book.user_details, book.loans, as_of)


def reminder_cadence(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return each upcoming payment's reminder interval and whether a reminder is due today."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    upcoming = reminders.payments_due(book.user_details, book.loans, as_of)
    upcoming = upcoming.select("loan_id", "user_id", "due_in")
    return reminders.reminder_cadence(upcoming, book.mail_log, as_of)


def missed_reminders(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """List ongoing loans that are not receiving reminders, for a retry or phone follow-up."""
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    return reminders.missed_reminders(
        book.loans, book.user_details, book.mail_log, as_of
    )


def mail_run_health(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    every_days: int = MAIL_INTERVAL_DAYS,
) -> DataFrame:
    """Report delivery metrics per reminder run, flagging outages and truncated or skipped runs."""
    today = resolve_business_time(as_of).date()
    return delivery.check_run_health(Book(spark, data_dir).mail_log, today, every_days)


def undeliverable_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_attempts: int = delivery.UNDELIVERABLE_MIN_ATTEMPTS,
) -> DataFrame:
    """List accounts whose email is missing, malformed or always fails, so it can be corrected."""
    book = Book(spark, data_dir)
    return delivery.undeliverable_contacts(
        book.user_details, book.mail_log, min_attempts
    )


def reminder_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    template: str | None = None,
    fallback: str = outbox.MISSING_VALUE_TEXT,
    follow_cadence: bool = False,
) -> DataFrame:
    """Queue a reminder for each upcoming payment and return the day's messages.

    ``template`` is a file that may use ``${user_id}``, ``${user_name}``, ``${user_email}``,
    ``${due_amount}`` and ``${due_date}``. ``follow_cadence`` skips loans with a recent reminder.
    """
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    store = Store(spark, out_dir)
    upcoming = reminders.payments_due(book.user_details, book.loans, as_of)
    if follow_cadence:
        upcoming = reminders.reminder_cadence(upcoming, book.mail_log, as_of).filter(
            "send_today"
        )
    messages = outbox.build_reminder_messages(
        upcoming, Wording.load(REMINDER, template, fallback)
    )
    outbox.enqueue_messages(store, REMINDER, as_of.date(), messages)
    return outbox.read_queued_messages(store, REMINDER, as_of.date()).select(
        *messages.columns
    )


def summary_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    template: str | None = None,
    team_name: str = outbox.TEAM_NAME,
    team_email: str = outbox.TEAM_EMAIL,
) -> DataFrame:
    """Queue the operations summary with its yearly and monthly reports and return the message.

    ``template`` is a file that may use ``${Recipient}``, ``${user_email}``, ``${date}``,
    ``${loan_issued}``, ``${total_amount_issued}``, ``${loan_paid}`` and ``${amount_paid}``.
    """
    as_of = resolve_business_time(as_of)
    book = Book(spark, data_dir)
    store = Store(spark, out_dir)
    run_date = as_of.date()
    activity = recent_activity(book.loans, as_of, lookback_days)
    wording = Wording.load(SUMMARY, template)
    message = outbox.build_summary_message(
        activity, run_date, wording, team_name, team_email
    )
    reports = outbox.build_summary_reports(book.borrowers, book.loans)
    outbox.enqueue_messages(store, SUMMARY, run_date, message, reports)
    return outbox.read_queued_messages(store, SUMMARY, run_date).select(
        *message.columns
    )
