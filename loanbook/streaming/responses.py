"""Incrementally match reminders to subsequent payments as data arrives on either feed.

Spark's stream-stream outer join requires watermarks, which would drop late payments, and it
produces every matching pair. Instead, both feeds are appended to a log table and each micro-batch
recomputes only the affected mails: those for the same loans, within two days of the batch's dates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import has_kind, has_status
from loanbook.functions.times import day_of, in_any_range
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.policy import DELIVERED, PAYMENT
from loanbook.servicing.responses import RESPONSE_WINDOW_DAYS, reminder_responses
from loanbook.sources.store import Release
from loanbook.streaming.runner import Stream
from loanbook.workspace import checkpoint

LOG = "mails_and_payments"
RESPONSES = "reminder_responses"
RESPONSE_SCHEMA = (
    "mail_id long, loan_id long, sent_at timestamp_ntz,"
    " payment_count long, amount_received double, first_payment_at timestamp_ntz"
)


def stream_reminder_responses(
    stream: Stream, mail_log: DataFrame, events: DataFrame
) -> DataFrame:
    """Maintain and return ``reminder_responses``, with one row per delivered mail."""
    store = stream.store
    mails = mail_log.filter(has_status(DELIVERED)).select(
        "mail_id", "loan_id", F.col("sent_at").alias("ts")
    )
    payments = events.filter(
        has_kind(PAYMENT) & (F.col("amount") > 0) & F.col("ts").isNotNull()
    )
    combined_feed = union_all(
        [mails, payments.select("event_id", "loan_id", "ts", "amount")]
    )

    def write_batch(batch: DataFrame, release: Release) -> None:
        entries = release.add(LOG, batch)
        is_affected = F.lit(True)
        if store.has(LOG):
            entries, is_affected = _with_nearby_log_entries(entries, store.read(LOG))
        is_mail = F.col("mail_id").isNotNull()
        responses = reminder_responses(
            entries.filter(is_mail & is_affected).select(
                "mail_id", "loan_id", entries.ts.alias("sent_at")
            ),
            entries.filter(~is_mail).drop("mail_id"),
        )
        release.add(RESPONSES, responses)

    deduplicated = stream.first_copies(combined_feed, "mail_id", "event_id")
    stream.run(
        deduplicated,
        write_batch,
        {RESPONSES: "mail_id"},
        logs={LOG: ["ts", "mail_id", "event_id"]},
    )
    return stream.result(RESPONSES, RESPONSE_SCHEMA, "mail_id")


def _with_nearby_log_entries(
    batch: DataFrame, log: DataFrame
) -> tuple[DataFrame, Column]:
    """Union ``batch`` with log entries for the same loans within the response window of its dates.

    Also return a condition selecting the affected mails, whose response windows are fully covered.
    """
    dates = [
        row.day for row in batch.select(day_of("ts").alias("day")).distinct().collect()
    ]
    window = timedelta(days=RESPONSE_WINDOW_DAYS)
    one_day = timedelta(days=1)
    is_affected = in_any_range("ts", [(day - window, day + one_day) for day in dates])
    in_scan_range = in_any_range(
        "ts", [(day - window, day + one_day + window) for day in dates]
    )
    nearby_entries = lookup_join(
        log.filter(in_scan_range).withColumn(
            "entry_id", F.coalesce("mail_id", "event_id")
        ),
        batch.select("loan_id").distinct(),
        "loan_id",
        "left_semi",
        spread_by="entry_id",
    )
    return checkpoint(batch.unionByName(nearby_entries.drop("entry_id"))), is_affected
