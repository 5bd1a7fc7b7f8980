"""Tests for loan book changes: published output, recovery from interruption, and idempotency."""

from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from loanbook.changes.loans import (
    get_pending_loans,
    validate_staged_loans,
    get_latest_versions,
)
from loanbook.changes.totals import build_monthly_report
from loanbook.operators.keyed import upsert
from loanbook.sources.book import Book
from tests.helpers import (
    AS_OF,
    TABLES,
    at,
    physical_plan,
    settings,
    write_book,
)


def replay_requests(borrowers, requests):
    """Apply requests sequentially, as a database would, and return the rows and rejected request IDs."""

    def round_to_signed_int(value, bits):
        if value is None:
            return None
        rounded = int(Decimal(value).to_integral_value(ROUND_HALF_UP))
        rounded.to_bytes(bits // 8, signed=True)
        return rounded

    borrowers_by_id = {row["user_id"]: dict(row) for row in borrowers}
    rejected_ids = set()
    unique_requests = {
        (row["requested_at"], row["request_id"]): row for row in requests
    }
    for (requested_at, request_id), request in sorted(unique_requests.items()):
        user_id = request["user_id"]
        is_denied = request["status"] == "denied"
        rejected_ids.add(request_id)
        try:
            updates = {
                "status": request["status"],
                "credit_limit": round_to_signed_int(request["credit_limit"], 64),
                "interest_rate": round_to_signed_int(request["interest_rate"], 32),
                "denied_reason": request["denied_reason"] if is_denied else None,
                "denied_at": requested_at if is_denied else None,
            }
        except OverflowError:
            continue
        has_valid_lengths = (
            len(updates["status"] or "") <= 20
            and len(updates["denied_reason"] or "") <= 200
        )
        allowed_op = "update" if user_id in borrowers_by_id else "insert"
        if has_valid_lengths and user_id is not None and request["op"] == allowed_op:
            new_borrower = {
                "user_id": user_id,
                "created_at": requested_at,
                "batch": request["batch"],
            }
            borrowers_by_id.setdefault(user_id, new_borrower).update(updates)
            rejected_ids.remove(request_id)
    columns = TABLES["borrowers"].columns
    return [
        tuple(row[name] for name in columns) for row in borrowers_by_id.values()
    ], rejected_ids


@pytest.fixture
def corrected_book(tmp_path):
    """Write a book staging a January-to-March correction of loan 1, then two invalid versions of it."""
    base_loan = {"loan_id": 1, "user_id": 1, "loan_amount": 10.0}
    staged_loan = {**base_loan, "staged_at": AS_OF, "created_at": at("2023-03-01")}
    return write_book(
        tmp_path,
        borrowers=[{"user_id": 1}],
        loans=[
            {**base_loan, "created_at": at("2023-01-31")},
            {**base_loan, "created_at": at("2023-02-01"), "loan_id": 2},
        ],
        staged_loans=[
            {**staged_loan, "stage_id": 1},
            {**staged_loan, "stage_id": 2, "user_id": 9},
            {**staged_loan, "stage_id": 3, "status": "s" * 21},
        ],
    )


def test_small_upsert_does_not_shuffle_loans_table(spark, sample_book):
    book = Book(spark, sample_book)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        latest_df = get_latest_versions(
            validate_staged_loans(book.staged_loans, book.borrowers)
        )
        plan = physical_plan(
            upsert(book.loans, get_pending_loans(latest_df), "loan_id")
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
