"""Audits of loans against the pricing terms, the lending rules and the payment ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import (
    all_matching_labels,
    first_matching_label,
    has_kind,
    has_status,
)
from loanbook.functions.money import (
    term_interest_fraction,
    zero_if_null,
    sum_or_zero,
    round_two_places,
)
from loanbook.functions.times import days, elapsed_seconds
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.operators.scans import (
    SkewAwareWindow,
    max_before,
    min_before,
    previous_row,
)
from loanbook.policy import (
    DEFAULT,
    DENIED,
    ISSUED,
    PAYMENT,
    STANDARD_TERMS,
    LendingTerms,
)
from loanbook.reports.timeline import cash_movements

PRICE_TOLERANCE = 0.05
DUPLICATE_WINDOW_SECONDS = 300.0

# Allow a few ULPs of rounding error so that a difference equal to the tolerance is not flagged.
FLOAT_EPSILON = 2e-15


def pricing_audit(
    borrowers: DataFrame,
    loans: DataFrame,
    terms: LendingTerms = STANDARD_TERMS,
    tolerance: float = PRICE_TOLERANCE,
) -> DataFrame:
    """Recompute each loan's due date, tax and amount due from ``terms`` and flag mismatches."""

    def exceeds_tolerance(stored_col: str, expected: Column) -> Column:
        return (
            F.abs(F.col(stored_col) - expected)
            > tolerance + F.abs(expected) * FLOAT_EPSILON
        )

    principal = F.col("loan_amount")
    due_at = F.col("created_at") + days(terms.term_days)
    tax = principal * terms.tax_share
    due_amount = (
        principal + tax + principal * term_interest_fraction("interest_rate", terms)
    )
    rates = borrowers.select("user_id", "interest_rate")
    return lookup_join(loans, rates, "user_id", spread_by="loan_id").select(
        "loan_id",
        due_at.alias("expected_due_at"),
        tax.alias("expected_tax"),
        due_amount.alias("expected_due_amount"),
        (F.col("due_at") != due_at).alias("due_at_wrong"),
        exceeds_tolerance("tax", tax).alias("tax_wrong"),
        exceeds_tolerance("due_amount", due_amount).alias("due_amount_wrong"),
    )


def get_client_limits(borrowers: DataFrame) -> DataFrame:
    """Return each client's ``credit_limit`` and, for denied clients, ``denied_since``."""
    denied_since = F.when(has_status(DENIED), F.col("denied_at")).alias("denied_since")
    return borrowers.select("user_id", "credit_limit", denied_since)


def limit_breach_conditions(
    issued_at_col: str, principal_col: str
) -> dict[str, Column]:
    """Return row-level breach conditions for disbursements joined to :func:`get_client_limits`."""
    return {
        "over_limit": F.col(principal_col) > F.col("credit_limit"),
        "after_denial": F.col(issued_at_col) > F.col("denied_since"),
    }


def lending_rule_audit(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return one row per loan and violated lending rule.

    The date of default is not stored, so ``due_at`` is used instead. A loan counts as open until
    ``paid_at``, or until ``due_at`` if it is unpaid.
    """
    is_dated = F.col("created_at").isNotNull()
    # Client rows have a null timestamp and loan id, so they sort first in their window partition.
    limits = F.struct("credit_limit", "denied_since").alias("limits")
    timeline = SkewAwareWindow(loans, ["user_id"], ["created_at", "loan_id"]).scan(
        union_all([loans, get_client_limits(borrowers).select("user_id", limits)]),
        client=max_before("limits"),
        first_default=min_before(
            F.when(is_dated & has_status(DEFAULT), F.col("due_at"))
        ),
        in_debt_until=max_before(F.when(is_dated, F.coalesce("paid_at", "due_at"))),
    )
    enriched = timeline.dropna(subset=["loan_id", "client"]).select("*", "client.*")
    rules = {
        **limit_breach_conditions("created_at", "loan_amount"),
        "after_default": F.col("first_default") <= F.col("created_at"),
        "second_open_loan": F.col("in_debt_until") > F.col("created_at"),
    }
    return enriched.select(
        "loan_id", "user_id", F.explode(all_matching_labels(rules)).alias("rule")
    )


def duplicate_movements(
    events: DataFrame, within_seconds: float = DUPLICATE_WINDOW_SECONDS
) -> DataFrame:
    """Return disbursements and payments that duplicate an earlier one under a different event id.

    Deduplicating by id misses these. A loan is disbursed once, so a second disbursement of the
    same amount is always a duplicate. Equal instalments are common, so a payment is a duplicate
    only if it follows an equal payment on the same loan by at most ``within_seconds``.
    """
    transactions = (
        cash_movements(events).dropna(subset="amount").drop("user_id", "recorded_at")
    )
    window = SkewAwareWindow(events, ["loan_id", "kind", "amount"], ["ts", "event_id"])
    gap_seconds = elapsed_seconds("previous.ts", "ts")
    is_duplicate = F.col("previous").isNotNull() & (
        has_kind(ISSUED) | (gap_seconds <= within_seconds)
    )
    return (
        window.scan(transactions.distinct(), previous=previous_row("event_id", "ts"))
        .filter(is_duplicate)
        .select(
            "event_id",
            "loan_id",
            "kind",
            "ts",
            F.col("amount").alias("excess_amount"),
            F.col("previous.event_id").alias("repeats_event_id"),
            gap_seconds.cast("double").alias("seconds_apart"),
        )
    )


def reconcile_ledger(loans: DataFrame, events: DataFrame) -> DataFrame:
    """Return loans that are missing on either side or whose amount paid differs from the ledger."""
    # Non-payment events only show that a loan is in the ledger, so collapse them to one row per loan.
    payment_cols = [
        F.when(has_kind(PAYMENT), F.col(c)).alias(c) for c in ("event_id", "amount")
    ]
    ledger_totals = (
        events.select("loan_id", *payment_cols)
        .distinct()
        .groupBy("loan_id")
        .agg(round_two_places(sum_or_zero("amount")).alias("ledger_paid"))
    )
    book_totals = loans.select(
        "loan_id", round_two_places(zero_if_null("amount_paid")).alias("book_paid")
    )
    finding = first_matching_label(
        {
            "not_in_book": F.col("book_paid").isNull(),
            "not_in_ledger": F.col("ledger_paid").isNull(),
            "amount_differs": F.col("book_paid") != F.col("ledger_paid"),
        }
    )
    return (
        book_totals.join(ledger_totals, "loan_id", "full")
        .select("loan_id", finding.alias("finding"), "book_paid", "ledger_paid")
        .filter(F.col("finding").isNotNull())
    )
