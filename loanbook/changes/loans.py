"""Loan updates from staged versions and daily status transitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import first_matching_label, has_status
from loanbook.functions.money import to_decimal, round_two_places
from loanbook.functions.times import timestamp_literal
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import latest_per_key
from loanbook.policy import DEFAULT, ONGOING, PAID
from loanbook.sources.schemas import LOANS
from loanbook.workspace import materialize_as_parquet

VERSION_ORDER = ["staged_at", "stage_id"]
MERGED_VERSIONS_TABLE = "merged_versions"


def validate_staged_loans(staged: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return staged rows with a rejection ``reason``, which is null for valid rows."""
    client_ids = borrowers.select("user_id", F.lit(True).alias("known"))
    reason = first_matching_label(
        {**LOANS.row_faults(), "unknown_client": F.col("known").isNull()}
    )
    joined = lookup_join(staged, client_ids, "user_id", "left", spread_by="stage_id")
    return joined.select(*staged.columns, reason.alias("reason"))


def get_latest_versions(
    validated: DataFrame, merged: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid version of each staged loan, with its ``VERSION_ORDER`` columns.

    ``merged`` tracks the versions already merged; ``pending`` is false if it has the same or a
    newer version. The result is materialized so that Spark knows its size and can merge a small
    batch with a broadcast join instead of shuffling the loan table.
    """
    valid_loans = validated.filter(F.col("reason").isNull()).drop("reason")
    latest = latest_per_key(valid_loans, "loan_id", VERSION_ORDER)
    is_pending = F.lit(True)
    if merged is not None:
        sort_key = F.struct(*VERSION_ORDER)
        latest = latest.join(
            merged.select("loan_id", sort_key.alias("merged")), "loan_id", "left"
        )
        is_pending = F.col("merged").isNull() | (sort_key > F.col("merged"))
    return materialize_as_parquet(
        latest.select(*LOANS.columns, *VERSION_ORDER, is_pending.alias("pending"))
    )


def get_pending_loans(versions: DataFrame) -> DataFrame:
    """Return the unmerged rows from :func:`get_latest_versions` in the loan table's schema."""
    return versions.filter("pending").select(*LOANS.columns)


def closing_status(as_of: datetime) -> Column:
    """Return a loan's new status at the daily close for ``as_of``, or null if it is unchanged."""
    as_of_ts = timestamp_literal(as_of)
    new_status = first_matching_label(
        {PAID: F.col("paid_at") <= as_of_ts, DEFAULT: F.col("due_at") <= as_of_ts}
    )
    return F.when(has_status(ONGOING), new_status)


def close_day(loans: DataFrame, as_of: datetime) -> DataFrame:
    """Return the loan table with ongoing loans marked paid if repaid, or defaulted if overdue."""
    return loans.withColumn("status", F.coalesce(closing_status(as_of), "status"))


def get_loans_to_close(loans: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows that :func:`close_day` would update, with their original values."""
    return loans.filter(has_status(ONGOING) & closing_status(as_of).isNotNull())


def get_status_changes(loans: DataFrame, as_of: datetime) -> DataFrame:
    """Return the new status and unpaid amount of each loan that :func:`close_day` would update."""
    return get_loans_to_close(loans, as_of).select(
        "loan_id",
        "user_id",
        closing_status(as_of).alias("new_status"),
        round_two_places(to_decimal("due_amount") - to_decimal("amount_paid")).alias(
            "unpaid_amount"
        ),
        F.lit(as_of.date()).alias("run_date"),
    )
