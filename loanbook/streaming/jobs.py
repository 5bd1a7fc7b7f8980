"""Entry points for the streaming jobs.

Each job reads feeds from ``data_dir``, writes its tables and checkpoint to ``out_dir``, and returns
its main table after processing all available files. Rerun it with the same ``out_dir`` to process
new files incrementally, or pass a trigger ``interval`` such as ``"1 minute"`` to keep it running.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanbook.policy import resolve_business_time
from loanbook.sources.book import Book
from loanbook.sources.schemas import BORROWER_REQUESTS, LOAN_EVENTS, MAIL_LOG
from loanbook.sources.store import Store
from loanbook.streaming import alerts, clients, ledger, responses
from loanbook.streaming.runner import FILES_PER_BATCH, Stream, read_feed


def weekly_activity_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain weekly totals of issued and settled loans."""
    events = read_feed(spark, data_dir, LOAN_EVENTS, files_per_batch)
    stream = Stream("weekly-activity", Store(spark, out_dir), interval)
    return ledger.stream_weekly_activity(stream, events)


def loan_balance_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each loan's cumulative payments and settlement time."""
    events = read_feed(spark, data_dir, LOAN_EVENTS, files_per_batch)
    stream = Stream("loan-balances", Store(spark, out_dir), interval)
    return ledger.stream_loan_balances(stream, events)


def loan_event_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate raw events, flagging late events and quarantining invalid ones."""
    events = read_feed(spark, data_dir, LOAN_EVENTS, files_per_batch)
    stream = Stream("event-landing", Store(spark, out_dir), interval)
    return ledger.ingest_events(stream, events)


def issuance_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Alert on payouts to unknown or denied clients, or above the credit limit."""
    events = read_feed(spark, data_dir, LOAN_EVENTS, files_per_batch)
    stream = Stream("issuance-alerts", Store(spark, out_dir), interval)
    return alerts.stream_issuance_alerts(stream, events, Book(spark, data_dir))


def overdue_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    as_of: datetime | None = None,
) -> DataFrame:
    """Alert on loans not settled by their due time. Rerun the job as ``as_of`` advances."""
    as_of = resolve_business_time(as_of)
    events = read_feed(spark, data_dir, LOAN_EVENTS, files_per_batch)
    return alerts.stream_overdue_alerts(
        Stream("overdue-alerts", Store(spark, out_dir)), events, as_of
    )


def client_change_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Apply inserts and updates to the client table, handling out-of-order requests."""
    requests = read_feed(spark, data_dir, BORROWER_REQUESTS, files_per_batch)
    stream = Stream("client-changes", Store(spark, out_dir), interval)
    return clients.stream_borrower_requests(
        stream, requests, Book(spark, data_dir, strict=True)
    )


def reminder_response_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track payments made within two days after each delivered reminder."""
    mail_log = read_feed(spark, data_dir, MAIL_LOG, files_per_batch)
    events = read_feed(spark, data_dir, LOAN_EVENTS, files_per_batch)
    stream = Stream("reminder-responses", Store(spark, out_dir), interval)
    return responses.stream_reminder_responses(stream, mail_log, events)
