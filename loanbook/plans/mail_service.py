"""Reminder and summary mail jobs over a date range. Idempotent, so safe to rerun at any time."""

from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.columns import any_of
from loanbook.functions.times import timestamp_literal, whole_days
from loanbook.operators.keyed import union_all
from loanbook.parallel import run_in_parallel
from loanbook.policy import LOOKBACK_DAYS, MAIL_INTERVAL_DAYS, resolve_business_time
from loanbook.reports.timeline import daily_activity, total_activity
from loanbook.servicing import outbox
from loanbook.servicing.outbox import OUTBOX, REMINDER, SUMMARY, Wording
from loanbook.servicing.reminders import not_yet_due, payments_due, reminder_cadence
from loanbook.sources.book import Book
from loanbook.sources.store import Store
from loanbook.workspace import checkpoint

CATCH_UP_DAYS = 14


class Run(NamedTuple):
    """The messages and attachments to enqueue for one job and run date."""

    job: str
    run_date: date
    messages: DataFrame
    attachments: dict[str, DataFrame] | None = None


def mail_service_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    every_days: int = MAIL_INTERVAL_DAYS,
    summary_every_days: int | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    follow_cadence: bool = False,
    reminder_template: str | None = None,
    summary_template: str | None = None,
    team_name: str = outbox.TEAM_NAME,
    team_email: str = outbox.TEAM_EMAIL,
) -> DataFrame:
    """Enqueue reminders and the summary for each scheduled date and return the outbox totals.

    By default the range starts on the business date and ends two weeks later, or today if that is
    earlier. The summary follows the reminder schedule unless ``summary_every_days`` is set. See
    ``reminder_outbox`` and ``summary_outbox`` for the other options. Each run is committed
    separately, so a restart skips completed runs and retries the rest. The book is read once.
    """
    summary_interval = every_days if summary_every_days is None else summary_every_days
    if min(every_days, summary_interval) < 1:
        raise ValueError("every_days and summary_every_days must be at least 1")
    first_date = first_date or resolve_business_time().date()
    last_date = last_date or min(
        first_date + timedelta(days=CATCH_UP_DAYS), date.today()
    )
    if (span_days := (last_date - first_date).days) < 0:
        raise ValueError("last_date lies before first_date")
    schedule = {
        job: [
            first_date + timedelta(days=offset)
            for offset in range(0, span_days + 1, interval)
        ]
        for job, interval in ((REMINDER, every_days), (SUMMARY, summary_interval))
    }
    book = Book(spark, data_dir)
    store = Store(spark, out_dir)

    def get_pending_dates(job: str) -> list[date]:
        return [day for day in schedule[job] if not outbox.is_queued(store, job, day)]

    runs: list[Run] = []
    if dates := get_pending_dates(SUMMARY):
        template = Wording.load(SUMMARY, summary_template)
        lookback = timedelta(days=lookback_days)
        runs += _build_summary_runs(
            book, dates, template, lookback, team_name, team_email
        )
    if dates := get_pending_dates(REMINDER):
        template = Wording.load(REMINDER, reminder_template)
        runs += _build_reminder_runs(book, dates, template, follow_cadence)
    run_in_parallel(spark, lambda run: outbox.enqueue_messages(store, *run), runs)
    return _aggregate_outbox_totals(store.read(OUTBOX), schedule)


def _build_reminder_runs(
    book: Book, dates: list[date], template: Wording, follow_cadence: bool
) -> Iterator[Run]:
    upcoming = checkpoint(
        payments_due(book.user_details, book.loans, _start_of_day(dates[0]))
    )
    for day in dates:
        due = upcoming.filter(not_yet_due(_start_of_day(day)))
        if follow_cadence:
            due = due.withColumn("due_in", whole_days(timestamp_literal(day), "due_at"))
            due = reminder_cadence(due, book.mail_log, _start_of_day(day)).filter(
                "send_today"
            )
        yield Run(REMINDER, day, outbox.build_reminder_messages(due, template))


def _build_summary_runs(
    book: Book,
    dates: list[date],
    template: Wording,
    lookback: timedelta,
    name: str,
    email: str,
) -> Iterator[Run]:
    reports = outbox.build_summary_reports(book.borrowers, book.loans)
    shared_dfs = [daily_activity(book.loans, dates[0] - lookback), *reports.values()]
    activity, *checkpointed_reports = run_in_parallel(
        book.spark, checkpoint, shared_dfs
    )
    attachments = dict(zip(reports, checkpointed_reports, strict=True))
    for day in dates:
        recent_totals = total_activity(activity.filter(F.col("day") > day - lookback))
        message = outbox.build_summary_message(
            recent_totals, day, template, name, email
        )
        yield Run(SUMMARY, day, message, attachments)


def _aggregate_outbox_totals(
    messages: DataFrame, schedule: dict[str, list[date]]
) -> DataFrame:
    one_row = messages.sparkSession.range(1, numPartitions=1)
    placeholders = [
        one_row.select(
            F.lit(job).alias("job"), F.explode(F.lit(dates)).alias("run_date")
        )
        for job, dates in schedule.items()
    ]
    is_scheduled = any_of(
        (F.col("job") == job) & F.col("run_date").isin(dates)
        for job, dates in schedule.items()
    )
    return (
        union_all([messages.filter(is_scheduled), *placeholders])
        .groupBy("run_date", "job")
        .agg(
            F.count("subject").alias("messages"),
            F.count_distinct("user_id").alias("clients_reminded"),
        )
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)
