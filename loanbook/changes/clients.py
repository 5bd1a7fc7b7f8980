"""Client updates derived from the loan book, and the history of client terms."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.changes.requests import TERM_COLUMNS, get_valid_updates
from loanbook.functions.columns import has_status
from loanbook.functions.times import timestamp_literal
from loanbook.operators.keyed import union_all
from loanbook.operators.scans import (
    SkewAwareWindow,
    count_before,
    max_before,
    next_row,
    previous_row,
)
from loanbook.policy import DEFAULT, DENIED

DEFAULTER_REASON = "Defaulter"


def get_newly_denied_clients(
    borrowers: DataFrame, loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Return rows marked as denied for clients who have defaulted and are not yet denied."""
    defaulters = loans.filter(has_status(DEFAULT)).select("user_id").distinct()
    denial_cols = {
        "status": F.lit(DENIED),
        "denied_reason": F.lit(DEFAULTER_REASON),
        "denied_at": timestamp_literal(as_of),
    }
    return (
        borrowers.filter(~has_status(DENIED))
        .join(defaulters, "user_id")
        .withColumns(denial_cols)
    )


def build_terms_history(borrowers: DataFrame, requests: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each client's status, credit limit and interest rate.

    The stored terms form the initial version, valid from the client's creation. Earlier updates
    and no-op updates are ignored.
    """
    initial = borrowers.select(
        "user_id", F.col("created_at").alias("valid_from"), *TERM_COLUMNS
    )
    updates = get_valid_updates(requests).select(
        "user_id",
        F.col("requested_at").alias("valid_from"),
        "request_id",
        *TERM_COLUMNS,
    )
    # The initial row has a null request id, so it sorts before updates with the same timestamp.
    is_initial = F.col("request_id").isNull()
    window = SkewAwareWindow(
        union_all([initial, updates]), ["user_id"], ["valid_from", "request_id"]
    )
    candidates = window.scan(
        union_all([initial, updates.distinct()]),
        opened=max_before(is_initial),
        previous=previous_row(*TERM_COLUMNS),
    )
    is_change = F.col("opened") & (F.struct(*TERM_COLUMNS) != F.col("previous"))
    versions = window.scan(
        candidates.filter(is_initial | is_change),
        earlier=count_before(),
        next=next_row("valid_from"),
    )
    return versions.select(
        "user_id",
        (F.col("earlier") + 1).alias("version_no"),
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        *TERM_COLUMNS,
    )
