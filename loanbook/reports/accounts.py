"""Monthly accounting postings per loan and the financial statement aggregated from them.

A loan is billed in full at issuance and accrues interest on a straight-line basis until its due
time, even if repaid early. Payments up to the due time are collections. The remaining balance is
written off, and later payments are recoveries. A loan's lifetime net income therefore equals its
payments less principal and tax, and its receivable returns to zero.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import any_of, first_matching_label, has_kind
from loanbook.functions.money import (
    MILLIONTH,
    zero_if_null,
    sum_or_zero,
    round_two_places,
)
from loanbook.functions.times import elapsed_days, month_start
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.policy import PAYMENT

CASH_ACCOUNTS = ["billed", "collected", "written_off", "recovered"]
ACCOUNTS = [*CASH_ACCOUNTS, "interest_earned"]


def validate_loans(loans: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a loan cannot be posted, or null if it is valid."""
    rejection_rules = {
        "missing_amount": any_of(map(F.isnull, ["loan_amount", "tax", "due_amount"])),
        "missing_time": F.isnull("created_at") | F.isnull("due_at"),
        "not_due_after_issue": F.col("due_at") <= F.col("created_at"),
    }
    return loans.withColumn("reason", first_matching_label(rejection_rules))


def validate_payments(events: DataFrame, validated_loans: DataFrame) -> DataFrame:
    """Deduplicate payments and add the loan's ``due_at`` and a rejection ``reason``, if any."""
    payments = events.filter(has_kind(PAYMENT)).select(
        "event_id", "loan_id", "ts", "amount"
    )
    loan_terms = validated_loans.select(
        "loan_id", "due_at", F.isnull("reason").alias("usable")
    )
    rejection_rules = {
        "missing_time": F.isnull("ts"),
        "missing_amount": F.isnull("amount"),
        "unknown_loan": F.isnull("usable"),
        "unusable_loan": ~F.col("usable"),
    }
    joined = lookup_join(
        payments.distinct(),
        loan_terms,
        "loan_id",
        "left",
        spread_by="event_id",
        probe=payments,
    )
    return joined.select(
        *payments.columns,
        "due_at",
        first_matching_label(rejection_rules).alias("reason"),
    )


def postings(loans: DataFrame, payments: DataFrame, last_month: date) -> DataFrame:
    """Return unrounded postings per loan and ``month_start`` through ``last_month``.

    Inputs must contain only valid rows. A write-off is posted as the full amount due plus a
    negative offset for each collection. This makes all entries additive, so they can be partially
    aggregated by loan and month before the shuffle.
    """
    entries = union_all(
        [_build_loan_entries(loans, last_month), _build_payment_entries(payments)]
    )
    totals = _aggregate_entries(
        entries.filter(F.col("month_start") <= last_month), "loan_id", "month_start"
    )
    return totals.withColumns({name: F.col(name).cast("double") for name in ACCOUNTS})


def build_monthly_statement(loan_postings: DataFrame, last_month: date) -> DataFrame:
    """Compute monthly income and closing receivables from the first posting through ``last_month``.

    Months without postings are zero-filled. The unpartitioned windows process only one row per month.
    """
    month_window = Window.orderBy("month_start")
    range_end = F.coalesce(
        F.date_sub(F.lead("month_start").over(month_window), 1), F.lit(last_month)
    )
    month_ranges = _aggregate_entries(loan_postings, "month_start").withColumn(
        "until", range_end
    )
    gap_filled = month_ranges.withColumn(
        "month", F.explode(_month_sequence("month_start", "until"))
    )
    has_postings = F.col("month") == F.col("month_start")
    monthly_totals = gap_filled.select(
        F.col("month").alias("month_start"),
        *[
            zero_if_null(F.when(has_postings, F.round(name, 6))).alias(name)
            for name in ACCOUNTS
        ],
    )
    net_income = F.col("interest_earned") - F.col("written_off") + F.col("recovered")
    receivable_change = F.col("billed") - F.col("collected") - F.col("written_off")
    return monthly_totals.select(
        "month_start",
        *[round_two_places(name).alias(name) for name in ACCOUNTS],
        round_two_places(net_income).alias("net_income"),
        round_two_places(F.sum(receivable_change).over(month_window)).alias(
            "receivable"
        ),
    )


def _build_loan_entries(loans: DataFrame, last_month: date) -> DataFrame:
    """Build entries for each month of a loan's term, assuming no payments are made."""
    month = F.col("month_start")
    issue_month = month_start("created_at")
    due_month = month_start("due_at")
    term_months = _month_sequence(issue_month, F.least(due_month, F.lit(last_month)))
    accrual_start = F.greatest("created_at", month.cast("timestamp_ntz"))
    accrual_end = F.least("due_at", F.add_months(month, 1).cast("timestamp_ntz"))
    accrual_fraction = elapsed_days(accrual_start, accrual_end) / elapsed_days(
        "created_at", "due_at"
    )
    interest = F.col("due_amount") - F.col("loan_amount") - F.col("tax")
    loan_months = loans.filter(issue_month <= last_month).withColumn(
        "month_start", F.explode(term_months)
    )
    return loan_months.select(
        "loan_id",
        "month_start",
        F.when(month == issue_month, F.col("due_amount")).alias("billed"),
        F.when(month == due_month, F.col("due_amount")).alias("written_off"),
        (interest * accrual_fraction).alias("interest_earned"),
    )


def _build_payment_entries(payments: DataFrame) -> DataFrame:
    """Build an entry in each payment's month, plus a write-off offset in the due month if on time."""
    amount = F.col("amount")
    is_on_time = F.col("ts") <= F.col("due_at")
    is_offset = F.col("offsets")
    offset_flags = F.when(is_on_time, F.lit([False, True])).otherwise(F.lit([False]))
    return payments.withColumn("offsets", F.explode(offset_flags)).select(
        "loan_id",
        month_start(F.when(is_offset, F.col("due_at")).otherwise(F.col("ts"))).alias(
            "month_start"
        ),
        F.when(is_on_time & ~is_offset, amount).alias("collected"),
        F.when(is_offset, -amount).alias("written_off"),
        F.when(~is_on_time, amount).alias("recovered"),
    )


def _aggregate_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    # Scale up accrued interest before summing: rounding each accrual to six decimal places would
    # accumulate cents of error.
    scaled_interest = sum_or_zero(F.col("interest_earned") * 1e6).try_cast(
        "decimal(31,6)"
    )
    interest_sum = (scaled_interest * MILLIONTH).alias("interest_earned")
    cash_sums = [sum_or_zero(name).alias(name) for name in CASH_ACCOUNTS]
    return entries.groupBy(*group_cols).agg(*cash_sums, interest_sum)


def _month_sequence(start: Column | str, end: Column | str) -> Column:
    return F.sequence(start, end, F.expr("interval 1 month"))
