"""Point-in-time history of each loan's status and amount paid.

The loan table holds only current state, so a report on a past date would include later payments.
History is rebuilt from each loan's dates and payments, ignoring the stored status and amount paid.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import first_matching_label, has_kind
from loanbook.functions.money import sum_or_zero, round_two_places
from loanbook.functions.times import timestamp_literal
from loanbook.operators.keyed import union_all
from loanbook.operators.scans import (
    SkewAwareWindow,
    count_before,
    max_before,
    next_row,
    sum_before,
)
from loanbook.policy import DEFAULT, ONGOING, PAID, PAYMENT
from loanbook.sources.store import Store

HISTORY_TABLE = "loan_state_history"


def build_loan_history(
    loans: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Build an SCD Type 2 history of each loan's status and amount paid.

    Each version covers ``[valid_from, valid_to)``, and ``valid_to`` is null for the version current
    at ``as_of``. Changes with the same timestamp produce one version, or none if they cancel out.
    Payments dated before the loan was issued take effect at issuance.

    Loan milestones and payments are unioned into one timeline, which avoids a join and lets the
    skew-aware window split a loan with many payments like any other hot key.
    """
    payments = events.filter(
        has_kind(PAYMENT) & (F.col("ts") <= timestamp_literal(as_of))
    )
    payments = payments.select("event_id", "loan_id", F.col("ts").alias("at"), "amount")
    timeline = (
        union_all([_get_milestones(loans, as_of), payments.distinct()])
        .groupBy("loan_id", "at")
        .agg(
            sum_or_zero("amount").alias("amount"),
            F.max("user_id").alias("user_id"),
            F.max("repaid").alias("repaid"),
            F.max("overdue").alias("overdue"),
        )
    )
    milestone = F.when(
        F.col("repaid").isNotNull(), F.struct("at", "user_id", "repaid", "overdue")
    )
    window = SkewAwareWindow(payments, ["loan_id"], ["at"])
    states = window.scan(
        timeline, paid=sum_before("amount"), earlier=max_before(milestone)
    )

    previous = F.col("earlier")
    current = F.coalesce(milestone, "earlier")
    amount_paid = round_two_places(F.col("paid") + F.col("amount"))
    is_change = (_status_at_milestone(current) != _status_at_milestone(previous)) | (
        amount_paid != round_two_places("paid")
    )
    changes = states.filter(current.isNotNull() & (previous.isNull() | is_change))
    return window.scan(changes, older=count_before(), next=next_row("at")).select(
        "loan_id",
        (F.col("older") + 1).alias("version_no"),
        current["user_id"].alias("user_id"),
        F.col("at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        _status_at_milestone(current).alias("status"),
        amount_paid.alias("amount_paid"),
    )


def get_loans_as_of(loans: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the loan table at ``as_of``.

    ``history`` must come from :func:`build_loan_history` and extend at least to ``as_of``. Loans
    issued later are excluded, and a later ``paid_at`` is set to null.
    """
    as_of_ts = timestamp_literal(as_of)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    active_versions = history.filter((F.col("valid_from") <= as_of_ts) & not_expired)
    return (
        loans.filter(F.col("created_at") <= as_of_ts)
        .drop("status", "amount_paid")
        .join(active_versions.select("loan_id", "status", "amount_paid"), "loan_id")
        .withColumn("paid_at", F.when(F.col("paid_at") <= as_of_ts, F.col("paid_at")))
        .select(*loans.columns)
    )


def publish(store: Store, history: DataFrame, as_of: datetime) -> DataFrame:
    """Overwrite the history table with the history up to ``as_of``, and read it back."""
    store.publish(_release_label(as_of), {HISTORY_TABLE: history})
    return store.read(HISTORY_TABLE)


def read_published_history(store: Store, as_of: datetime) -> DataFrame:
    """Read the stored history; raise ValueError if it ends before ``as_of`` and so is stale."""
    release, _ = store.parts(HISTORY_TABLE)
    if release and release.label < _release_label(as_of):
        raise ValueError(
            f"{release.label} ends before {as_of}; rebuild the history first"
        )
    return store.read(HISTORY_TABLE)


def _release_label(as_of: datetime) -> str:
    """Return a release label that sorts chronologically."""
    return f"loan-history-{as_of:%Y%m%d-%H%M%S-%f}"


def _get_milestones(loans: DataFrame, as_of: datetime) -> DataFrame:
    """Return possible status change times from issuance to ``as_of``, with repaid/overdue flags."""
    milestone_ts = F.col("at")
    exploded = loans.withColumn(
        "at", F.explode(F.array("created_at", "due_at", "paid_at"))
    )
    return exploded.filter(
        milestone_ts.between(F.col("created_at"), timestamp_literal(as_of))
    ).select(
        "loan_id",
        "at",
        "user_id",
        (F.col("paid_at") <= milestone_ts).eqNullSafe(True).alias("repaid"),
        (F.col("due_at") <= milestone_ts).eqNullSafe(True).alias("overdue"),
    )


def _status_at_milestone(milestone: Column) -> Column:
    return first_matching_label(
        {PAID: milestone["repaid"], DEFAULT: milestone["overdue"]}, ONGOING
    )
