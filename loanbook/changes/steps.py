"""Reusable job steps that add changes and their log entries to a :class:`BookTransaction`."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.changes import clients, loans
from loanbook.changes.amendment import BookTransaction
from loanbook.sources.schemas import BORROWERS
from loanbook.workspace import materialize_as_parquet


def ingest_staged_loans(txn: BookTransaction, validated: DataFrame) -> DataFrame:
    """Quarantine invalid staged rows and return the loan versions still to be merged.

    In-place updates track the merged versions, so that a version left in staging cannot revert a
    later daily close.
    """
    versions = loans.get_latest_versions(
        validated, txn.recall(loans.MERGED_VERSIONS_TABLE, "loan_id")
    )
    rejected = validated.filter(F.col("reason").isNotNull())
    txn.record("rejected_staged_loans", rejected, ["stage_id"])
    if txn.in_place:
        version_keys = versions.filter("pending").select(
            "loan_id", *loans.VERSION_ORDER
        )
        txn.remember(loans.MERGED_VERSIONS_TABLE, version_keys, "loan_id")
    return loans.get_pending_loans(versions)


def log_status_changes(
    txn: BookTransaction, open_loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Log the daily close's loan status changes by run date and return them."""
    status_changes = loans.get_status_changes(open_loans, as_of)
    txn.record("status_changes", status_changes, ["run_date", "loan_id", "new_status"])
    return status_changes


def deny_and_log_defaulters(
    txn: BookTransaction, all_loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Deny and log defaulters who are not yet denied, and return their updated rows."""
    denied = materialize_as_parquet(
        clients.get_newly_denied_clients(txn.book.borrowers, all_loans, as_of)
    )
    txn.change(BORROWERS, denied)
    txn.record("newly_denied", denied, ["user_id", "denied_at"])
    return denied
