"""Tests for jobs against hand-calculated results, using synthetic data with ties, nulls and boundary values."""

from collections import Counter
from datetime import date, timedelta

import pytest

from loanbook.catalog import JOBS
from tests.helpers import (
    AS_OF,
    at,
    write_book_as_of,
    collect_rows,
    fetch_sql_rows,
    write_book,
)

JAN_1, JAN_31, FEB_1, MAR_5 = map(
    at, ["2023-01-01", "2023-01-31", "2023-02-01", "2023-03-05"]
)
END_OF_JANUARY = at("2023-01-31 23:59:59")


def make_records(columns, *rows, **common_fields):
    return [dict(zip(columns.split(), row), **common_fields) for row in rows]


LOANS = make_records(
    "loan_id user_id created_at paid_at status loan_amount due_amount amount_paid",
    (11, 1, JAN_1, JAN_31, "paid", 100, 110, 110),
    (12, 1, FEB_1, at("2023-02-11"), "paid", 300, 330, 330),
    (13, 2, END_OF_JANUARY, None, "default", 200, 250, 50),
    (14, 1, AS_OF - timedelta(days=90), None, "ongoing", 100, 110, 10),
    (15, 3, None, None, "Default"),
    (16, 9, AS_OF - timedelta(days=89), None, "ongoing", 50, 100),
)
EVENT_COLUMNS = "event_id loan_id user_id kind ts amount"
BOOK = {
    "borrowers": make_records(
        "user_id status batch credit_limit interest_rate denied_reason denied_at",
        (1, "approved", 1, 1000, 20),
        (2, "denied", 2, 500, 70, "Defaulter", at("2023-05-02")),
        (3, "approved", None, 0),
        (4, "Approved", 1, 100, 20, ""),
        (5, "approved", 3, 300, 20),
        created_at=JAN_1,
    ),
    "loans": [
        {
            **loan,
            "due_at": loan["created_at"] and loan["created_at"] + timedelta(days=90),
        }
        for loan in LOANS
    ],
    "staged_loans": make_records(
        "stage_id loan_id user_id status",
        (1, 11, 1),
        (2, 11, 8),
        (3, None, None, "s" * 21),
        (4, 20, 1, "🙂" * 20),
    ),
    "borrower_requests": make_records(
        "request_id requested_at interest_rate",
        *[(1, FEB_1, 29.5)] * 2,
        (2, MAR_5, 30),
        op="update",
        user_id=1,
        status="approved",
        credit_limit=1000,
    ),
    "loan_events": make_records(
        EVENT_COLUMNS,
        (1, 11, 1, "issued", JAN_1, 100),
        *[(2, 11, 1, "payment", JAN_31, 120)] * 2,
        (3, 11, 1, "payment", JAN_31, -10),
        (4, 11, 1, "paid", JAN_31, 110),
        (5, 13, 2, "payment", MAR_5, 40),
        (6, 99, 2, "payment", None, 5),
        (7, 13, 2, "issued", END_OF_JANUARY, 200),
    ),
    "user_details": make_records(
        "user_id user_email phone_number",
        (1, " A@example.org", "0000000000"),
        (2, "a@example.org", "1"),
        (3, "nobody", "1 "),
        (4, None, "0000000000"),
    ),
    "mail_log": make_records(
        "mail_id", (1,), (2,), (3,), user_id=2, recipient="a@example.org"
    ),
}


def to_row_multiset(rows):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("by_hand"), **BOOK)


def test_undeliverable_contacts_respects_min_attempts(spark, book):
    undeliverable_df = JOBS["undeliverable_contacts"](spark, book, min_attempts=4)
    assert sorted(collect_rows(undeliverable_df, "user_id")) == [(3,), (4,)]


def test_duplicate_time_tolerance_applies_to_payments_but_not_disbursements(
    spark, tmp_path
):
    events = [
        (1, "issued", 0, 100),
        (1, "issued", 0, 100),
        (2, "issued", 9000.5, 100),
        (3, "payment", 0, 10),
        (4, "payment", 300, 10),
        (5, "payment", 601, 10),
        (6, "payment", 601, 11),
    ]
    rows = [
        (n, 1, 1, kind, JAN_1 + timedelta(seconds=offset), amount)
        for n, kind, offset, amount in events
    ]
    book = write_book(
        tmp_path,
        loan_events=make_records(EVENT_COLUMNS, *rows, (7, 2, 1, "issued", JAN_1, 100)),
    )
    duplicates_df = JOBS["duplicate_movements"](spark, book).drop(
        "loan_id", "kind", "ts"
    )
    assert sorted(collect_rows(duplicates_df)) == [(2, 100, 1, 9000.5), (4, 10, 3, 300)]
    assert JOBS["duplicate_movements"](spark, book, within_seconds=301).count() == 3


def test_finds_all_duplicate_disbursements_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    duplicate_clause = (
        "where kind = 'issued' group by all having count(distinct event_id) > 1"
    )
    duplicates_df = JOBS["duplicate_movements"](spark, data_dir).filter(
        "kind = 'issued'"
    )
    expected = fetch_sql_rows(
        data_dir, f"select loan_id from loan_events {duplicate_clause}"
    )
    assert expected and sorted(collect_rows(duplicates_df, "loan_id")) == sorted(
        expected
    )


def test_mail_run_health_flags_only_anomalous_runs_as_volume_grows(spark, tmp_path):
    def get_run_time(run):
        return AS_OF + timedelta(days=2 * run - 40)

    attempt_counts = {run: int(20 * 1.2**run) for run in range(19) if run != 12} | {
        15: 30
    }
    attempts = [
        (get_run_time(run), run == 17 and n % 2)
        for run in attempt_counts
        for n in range(attempt_counts[run])
    ]
    log_rows = [
        (n, sent_at, "Fail" if failed else "Success")
        for n, (sent_at, failed) in enumerate(attempts)
    ]
    book = write_book(
        tmp_path, mail_log=make_records("mail_id sent_at status", *log_rows)
    )
    runs = JOBS["mail_run_health"](spark, book).collect()
    assert len(runs) == 20
    for flag, expected in {
        "skipped": [12, 19],
        "cut_short": [15],
        "outage": [17],
    }.items():
        assert {run.run_date for run in runs if run[flag]} == {
            get_run_time(n).date() for n in expected
        }


def test_collections_forecast_approximates_actual_repayments(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    as_of = at("2023-07-01")
    snapshot_dir = write_book_as_of(data_dir, as_of, tmp_path)
    forecast_df = JOBS["collections_forecast"](spark, snapshot_dir, as_of=as_of)
    actuals_sql = f"""
        select count(*), sum(due_amount) from loans
        where created_at < '{as_of}' and due_at > '{as_of}'
            and paid_at > '{as_of}' and paid_at <= '{as_of + timedelta(weeks=13)}'
    """
    (forecast_totals,) = collect_rows(
        forecast_df.groupBy().sum("expected_loans", "expected_amount")
    )
    assert forecast_totals == pytest.approx(
        fetch_sql_rows(data_dir, actuals_sql)[0], rel=0.05
    )


def test_backtest_scores_use_only_data_available_one_year_earlier(spark, tmp_path):
    issued_at = at("2022-06-01")
    loans = make_records(
        "loan_id user_id created_at paid_at status amount_paid",
        (1, 1, issued_at, issued_at + timedelta(days=80), "paid", 100),
        (2, 2, issued_at, issued_at + timedelta(days=10), "paid", 130),
        (3, 3, issued_at, issued_at + timedelta(days=10), "paid", 130),
        (4, 4, issued_at, JAN_1, "paid", 900),
        (5, 1, JAN_1, None, "default", 0),
        (6, 1, FEB_1, MAR_5, "paid", 900),
        (7, 2, FEB_1, MAR_5, "paid", 110),
        (8, 4, FEB_1, None, "default", 0),
        loan_amount=100,
    )
    bands_df = JOBS["score_backtest"](spark, write_book(tmp_path, loans=loans))
    # Clients 2 and 3 tie for the best score, 1 is last, and 4 is excluded for repaying exactly at the cutoff.
    assert sorted(collect_rows(bands_df)) == [
        (1, 1, 1, 0, 0),
        (2, 1, 0, 0, None),
        (4, 1, 2, 1, 50),
    ]


def test_issuance_forecast_extrapolates_monthly_doubling(spark, tmp_path):
    loans = make_records(
        "loan_id user_id created_at loan_amount",
        (1, 1, at("2023-09-30"), 100),
        (2, 1, at("2023-10-01"), 0),
        (3, 1, at("2023-11-01"), 400),
        (4, 1, at("2023-12-01"), 300),
        (5, 1, at("2023-12-31 23:59:59"), 500),
        (6, 1, at("2024-01-01"), 7),
        (7, 2, at("2023-11-01"), 100),
        (8, 2, at("2023-12-01"), 100),
    )
    book = write_book(tmp_path, borrowers=BOOK["borrowers"], loans=loans)
    assert sorted(collect_rows(JOBS["issuance_forecast"](spark, book, months=2))) == [
        (1, date(2024, 1, 1), pytest.approx(1600), pytest.approx(2**12), 3),
        (1, date(2024, 2, 1), pytest.approx(3200), pytest.approx(2**12), 3),
    ]
