"""Tests for in-place loan book updates across chained jobs, reruns and late-arriving data."""

from datetime import timedelta

import pytest

from loanbook.catalog import JOBS
from loanbook.changes.totals import build_monthly_report
from loanbook.parallel import run_in_parallel
from loanbook.sources.book import Book
from tests.helpers import (
    AS_OF,
    TABLES,
    assert_same_rows,
    append_parquet_file,
    collect_rows,
    write_book,
)
from tests.test_changes import replay_requests


def day(offset):
    return AS_OF + timedelta(days=offset)


def make_request(request_id, op, user_id, day_offset, **overrides):
    defaults = dict.fromkeys(TABLES["borrower_requests"].columns)
    required_fields = {
        "request_id": request_id,
        "op": op,
        "user_id": user_id,
        "requested_at": day(day_offset),
    }
    return defaults | required_fields | overrides


def lines(file_name, first_id, *texts):
    return [
        {"line_id": line_id, "file_name": file_name, "line": text}
        for line_id, text in enumerate(texts, first_id)
    ]


@pytest.mark.parametrize("out", ["book", "stream"])
def test_stream_includes_clients_loaded_between_runs(spark, tmp_path, out):
    early_update = make_request(1, "update", 8, -1, status="approved")
    data_dir = write_book(tmp_path / "book", borrower_requests=[early_update])
    JOBS["client_change_stream"](spark, data_dir, tmp_path / out)
    csv_lines = [f"7,{day(-9)},approved,1,100,20,,", f"8,{day(-9)},denied,1,5,9,Fraud,"]
    append_parquet_file(data_dir, "borrower_lines", lines("clients.csv", 1, *csv_lines))
    JOBS["load_loan_book"](spark, data_dir, data_dir)

    existing_borrowers = [
        row.asDict() for row in Book(spark, data_dir).borrowers.collect()
    ]
    new_requests = [
        make_request(2, "update", 7, 0, status="approved", credit_limit=200.0),
        make_request(3, "insert", 8, 0, status="approved", credit_limit=9999.0),
    ]
    append_parquet_file(data_dir, "borrower_requests", [*new_requests, early_update])
    clients_df = JOBS["client_change_stream"](spark, data_dir, tmp_path / out)
    assert_same_rows(
        collect_rows(clients_df), replay_requests(existing_borrowers, new_requests)[0]
    )


@pytest.fixture
def running_book(tmp_path):
    """Write a book of 100 loans, where loan ``n`` belongs to client ``n`` and is due on day ``n``."""
    base_loan = {"status": "ongoing", "created_at": day(-40), "loan_amount": 10.0}
    existing_loans = [
        {**base_loan, "loan_id": n, "user_id": n, "due_at": day(n)}
        for n in range(1, 101)
    ]
    return write_book(
        tmp_path,
        borrowers=[{"user_id": n, "status": "approved"} for n in range(1, 101)],
        loans=existing_loans,
        staged_loans=[
            {**existing_loans[0], "stage_id": 1, "staged_at": day(1), "due_at": day(0)},
            {
                **base_loan,
                "stage_id": 2,
                "staged_at": day(2),
                "loan_id": 200,
                "user_id": 50,
            },
            {**base_loan, "stage_id": 3, "staged_at": day(1), "loan_id": 201},
            {**base_loan, "stage_id": 4, "staged_at": day(2), "loan_id": 202},
        ],
    )


def test_reports_handle_loaded_amount_exceeding_int64(spark, running_book):
    large_amount = "10000000000000000000"
    line = f"1,500,2023-01-01 00:00:00,2023-04-01 00:00:00,,default,{large_amount},0,{large_amount},0"
    append_parquet_file(running_book, "loan_lines", lines("huge.csv", 1, line))
    JOBS["load_loan_book"](spark, running_book, running_book)
    report_names = """
        monthly_issuance monthly_profitability yearly_status_summary batch_adherence worst_clients
        client_repayment_profile exposure_concentration receivables_aging daily_open_book
    """.split()
    for rows in run_in_parallel(
        spark, lambda name: collect_rows(JOBS[name](spark, running_book)), report_names
    ):
        assert any(1e19 in row for row in rows)
