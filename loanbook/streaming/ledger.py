"""Ledger streams: event ingestion, loan balances and weekly activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import to_column, first_matching_label, has_kind
from loanbook.functions.money import exact_sum, sum_or_zero, round_two_places
from loanbook.functions.times import day_of, days
from loanbook.policy import ISSUED, PAYMENT, SETTLED
from loanbook.sources.store import Release
from loanbook.streaming.runner import Stream, cached

LATE_AFTER_DAYS = 1


def when_kind(kind: str, value: Column | str) -> Column:
    """Return ``value`` for events of ``kind`` and null otherwise, for conditional aggregation."""
    return F.when(has_kind(kind), to_column(value))


def stream_weekly_activity(stream: Stream, events: DataFrame) -> DataFrame:
    """Maintain ``weekly_activity``: loans issued and settled per week, starting on Thursday."""
    valid_events = events.filter(has_kind(ISSUED, SETTLED) & F.col("ts").isNotNull())
    # Windows are aligned to the Unix epoch (1970-01-01), which was a Thursday.
    weekly_totals = (
        stream.first_copies(
            valid_events.select("event_id", "kind", "ts", "amount"), "event_id"
        )
        .groupBy(F.window("ts", "7 days"))
        .agg(
            day_of("window.start").alias("week_start"),
            F.count_if(has_kind(ISSUED)).alias("loan_issued"),
            exact_sum(when_kind(ISSUED, "amount"))
            .cast("double")
            .alias("total_issued_amount"),
            F.count_if(has_kind(SETTLED)).alias("loan_paid"),
            exact_sum(when_kind(SETTLED, "amount"))
            .cast("double")
            .alias("total_paid_amount"),
        )
    )
    return stream.upsert(weekly_totals.drop("window"), "weekly_activity", "week_start")


def stream_loan_balances(stream: Stream, events: DataFrame) -> DataFrame:
    """Maintain ``loan_balances``: each loan's payout, cumulative payments and settlement time."""
    valid_events = events.filter(
        has_kind(ISSUED, PAYMENT, SETTLED) & F.col("ts").isNotNull()
    )
    first_issuance = F.min(when_kind(ISSUED, F.struct("ts", "event_id", "amount")))
    balances = (
        stream.first_copies(
            valid_events.select("event_id", "loan_id", "kind", "ts", "amount"),
            "event_id",
        )
        .groupBy("loan_id")
        .agg(
            first_issuance.ts.alias("issued_at"),
            first_issuance.amount.alias("loan_amount"),
            F.count_if(has_kind(PAYMENT)).alias("payment_count"),
            round_two_places(sum_or_zero(when_kind(PAYMENT, "amount"))).alias(
                "amount_paid"
            ),
            F.max(when_kind(PAYMENT, "ts")).alias("last_payment_at"),
            F.min(when_kind(SETTLED, "ts")).alias("paid_at"),
        )
    )
    return stream.upsert(balances, "loan_balances", "loan_id")


def ingest_events(stream: Stream, events: DataFrame) -> DataFrame:
    """Route deduplicated events to ``clean_events`` or ``rejected_events``; return the former."""

    def write_batch(batch: DataFrame, release: Release) -> None:
        with cached(batch):
            release.add_all(**_split_clean_and_rejected(batch))

    stream.run(stream.first_copies(events, "event_id"), write_batch)
    return stream.result(
        "clean_events", _split_clean_and_rejected(events)["clean_events"].schema
    )


def _split_clean_and_rejected(events: DataFrame) -> dict[str, DataFrame]:
    rejection_reason = first_matching_label(
        {
            "unknown_kind": ~has_kind(ISSUED, PAYMENT, SETTLED),
            "ts_missing": F.col("ts").isNull(),
            "amount_missing": F.col("amount").isNull(),
        }
    )
    is_late = F.col("recorded_at") > F.col("ts") + days(LATE_AFTER_DAYS)
    valid_events = events.filter(rejection_reason.isNull())
    return {
        "clean_events": valid_events.withColumn("is_late", is_late).drop("recorded_at"),
        "rejected_events": events.withColumn("reason", rejection_reason).dropna(
            subset="reason"
        ),
    }
