"""Streaming alerts for payouts that violate lending rules and for overdue loans."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.audits.lending import get_client_limits, limit_breach_conditions
from loanbook.functions.columns import all_matching_labels, has_kind
from loanbook.functions.times import days, timestamp_literal
from loanbook.operators.joins import lookup_join
from loanbook.policy import ISSUED, SETTLED, STANDARD_TERMS
from loanbook.sources.book import Book
from loanbook.sources.store import Release
from loanbook.streaming.ledger import when_kind
from loanbook.streaming.runner import Stream, cached

ISSUANCE_ALERT_SCHEMA = (
    "event_id long, rule string, loan_id long, user_id long, ts timestamp_ntz"
)
OVERDUE = "overdue_alerts"
DEADLINES = "loan_deadlines"
CLOCK = "overdue_clock"


def issuance_alerts(payouts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return one row per payout event and violated rule."""
    user_ids = payouts.select("user_id").distinct()
    clients = get_client_limits(borrowers.join(user_ids, "user_id", "left_semi"))
    clients = clients.withColumn("known", F.lit(True))
    rules = {
        "unknown_client": F.col("known").isNull(),
        **limit_breach_conditions("ts", "amount"),
    }
    return lookup_join(
        payouts, clients, "user_id", "left", spread_by="event_id"
    ).select(
        "event_id",
        F.explode(all_matching_labels(rules)).alias("rule"),
        "loan_id",
        "user_id",
        "ts",
    )


def stream_issuance_alerts(stream: Stream, events: DataFrame, book: Book) -> DataFrame:
    """Append alerts for new payouts to ``issuance_alerts`` and return that table.

    Client data is refreshed for each micro-batch, so a denial takes effect without a restart.
    The query is stateless: alerts are deduplicated with an anti-join against the output table.
    """
    store, table = stream.store, "issuance_alerts"

    def write_batch(batch: DataFrame, release: Release) -> None:
        book.refresh()
        with cached(batch.distinct()) as distinct_payouts:
            alerts = issuance_alerts(distinct_payouts, book.borrowers)
            if store.has(table):
                id_range = distinct_payouts.agg(
                    F.min("event_id"), F.max("event_id")
                ).first()
                existing_alerts = store.read(table).filter(
                    F.col("event_id").between(*id_range)
                )
                alerts = alerts.join(existing_alerts, ["event_id", "rule"], "left_anti")
            release.add(table, alerts)

    payouts = events.filter(has_kind(ISSUED)).drop("kind", "recorded_at")
    stream.run(payouts, write_batch, logs={table: ["event_id"]})
    return stream.result(table, ISSUANCE_ALERT_SCHEMA)


def loan_deadlines(events: DataFrame) -> DataFrame:
    """Return the due time and first settlement time of each loan.

    Both use ``min``, so duplicates do not affect them, and neither depends on the current time.
    """
    first_issuance = F.min(when_kind(ISSUED, F.struct("ts", "event_id", "user_id")))
    return (
        events.filter(has_kind(ISSUED, SETTLED) & F.col("ts").isNotNull())
        .groupBy("loan_id")
        .agg(
            first_issuance.user_id.alias("user_id"),
            (first_issuance.ts + days(STANDARD_TERMS.term_days)).alias("due_at"),
            F.min(when_kind(SETTLED, "ts")).alias("settled_at"),
        )
    )


def with_alerts(deadlines: DataFrame, as_of: datetime) -> DataFrame:
    """Add an ``alert`` flag for loans due by ``as_of`` that were not settled on time.

    Settlement times later than ``as_of`` are set to null.
    """
    now = timestamp_literal(as_of)
    due_at = F.col("due_at")
    settled_at = F.col("settled_at")
    alert = (due_at <= now) & (settled_at.isNull() | (settled_at > due_at))
    columns = {
        "settled_at": F.when(settled_at <= now, settled_at),
        "alert": alert.eqNullSafe(True),
    }
    return deadlines.withColumns(columns)


def stream_overdue_alerts(
    stream: Stream, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Update ``overdue_alerts`` for ``as_of`` and return the active alerts.

    No event is emitted when a loan falls due, so a change in ``as_of`` first re-evaluates loans
    due or settled between the previous and new values. Each micro-batch then re-evaluates the
    loans it contains. Only alerts and retractions are written: a late-arriving event for an
    on-time settlement sets ``alert`` to false.
    """
    store = stream.store

    def update_alerts(deadlines: DataFrame, release: Release) -> None:
        evaluated = with_alerts(deadlines, as_of)
        changes = evaluated.filter("alert")
        if store.has(OVERDUE):
            retractions = evaluated.filter("not alert").join(
                store.read(OVERDUE), "loan_id", "left_semi"
            )
            changes = changes.unionByName(retractions)
        release.add(OVERDUE, changes)

    previous_as_of = (
        store.read(CLOCK).first().as_of if store.has(CLOCK) else datetime.min
    )
    if previous_as_of != as_of:
        with store.release(f"{stream.name}-clock") as clock_release:
            one_row = store.spark.range(1, numPartitions=1)
            clock_release.replace(
                CLOCK, one_row.select(timestamp_literal(as_of).alias("as_of"))
            )
            if store.has(DEADLINES):
                bounds = [
                    timestamp_literal(ts) for ts in sorted([previous_as_of, as_of])
                ]
                in_range = F.col("due_at").between(*bounds) | F.col(
                    "settled_at"
                ).between(*bounds)
                loan_ids = store.read(DEADLINES).filter(in_range).select("loan_id")
                update_alerts(
                    store.read(DEADLINES, "loan_id", among=loan_ids), clock_release
                )

    deadlines = loan_deadlines(events)
    stream.run(
        deadlines,
        lambda batch, release: update_alerts(release.add(DEADLINES, batch), release),
        {DEADLINES: "loan_id", OVERDUE: "loan_id"},
    )
    alerts = stream.result(OVERDUE, with_alerts(deadlines, as_of).schema, "loan_id")
    return alerts.filter("alert").drop("alert")
