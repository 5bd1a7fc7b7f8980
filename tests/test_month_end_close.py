"""Tests for the month-end close, using a small synthetic loan book with hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loanbook.plans.month_end_close import month_end_close_run
from loanbook.sources.store import Store
from tests.helpers import (
    at,
    append_parquet_file,
    collect_rows,
    fetch_sql_rows,
    stopped_while_writing,
    write_book,
)

ISSUE, DUE = at("2023-01-22"), at("2023-03-03")
JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2023, month, 1) for month in range(1, 7)
)
LOAN = {
    "created_at": ISSUE,
    "due_at": DUE,
    "loan_amount": 100.0,
    "tax": 5.0,
    "due_amount": 145.0,
}

# Loan 1 accrues 40 in interest over 40 days: 10 in January, 28 in February and 2 in March.
EXPECTED_STATEMENT = [
    (JANUARY, 145.0, 0.0, 0.0, 0.0, 10.0, 10.0, 145.0),
    (FEBRUARY, 0.0, 45.0, 0.0, 0.0, 28.0, 28.0, 100.0),
    (MARCH, 0.0, 20.0, 80.0, 0.0, 2.0, -78.0, 0.0),
    (APRIL, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (MAY, 0.0, 0.0, 0.0, 30.0, 0.0, 30.0, 0.0),
    (JUNE, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
]


def make_payment(event_id, ts, amount, loan_id=1):
    return {
        "event_id": event_id,
        "loan_id": loan_id,
        "kind": "payment",
        "ts": ts,
        "amount": amount,
    }


@pytest.fixture
def book(tmp_path):
    overrides = [{}, {"tax": None}, {"due_at": None}, {"due_at": ISSUE}]
    loans = [
        {"loan_id": n, "user_id": 7, **LOAN, **override}
        for n, override in enumerate(overrides, 1)
    ]
    events = [
        *[make_payment(1, at("2023-02-01"), 50.0)] * 2,
        make_payment(2, at("2023-02-28 23:59:59"), -5.0),
        make_payment(3, DUE, 20.0),
        make_payment(4, at("2023-05-09"), 30.0),
        *[make_payment(5, None, 1.0)] * 2,
        make_payment(6, DUE, None),
        make_payment(7, DUE, 1.0, loan_id=404),
        make_payment(8, DUE, 1.0, loan_id=2),
    ]
    return write_book(tmp_path / "book", loans=loans, loan_events=events)


def test_close_posts_by_month_and_quarantines_invalid_rows_idempotently(
    spark, book, tmp_path
):
    for _ in range(2):
        statement_df = month_end_close_run(
            spark, book, tmp_path, last_month=date(2023, 6, 30)
        )
        assert collect_rows(statement_df) == EXPECTED_STATEMENT
    store = Store(spark, tmp_path)
    postings = sorted(
        collect_rows(store.read("loan_postings"), "loan_id", "month_start")
    )
    assert postings == [(1, JANUARY), (1, FEBRUARY), (1, MARCH), (1, MAY)]
    assert sorted(collect_rows(store.read("unposted_loans"), "loan_id", "reason")) == [
        (2, "missing_amount"),
        (3, "missing_time"),
        (4, "not_due_after_issue"),
    ]
    assert sorted(
        collect_rows(store.read("unposted_payments"), "event_id", "reason")
    ) == [
        (5, "missing_time"),
        (6, "missing_amount"),
        (7, "unknown_loan"),
        (8, "unusable_loan"),
    ]


def test_late_arriving_payment_restates_month_only_after_successful_close(
    spark, book, tmp_path
):
    month_end_close_run(spark, book, tmp_path, last_month=FEBRUARY)
    append_parquet_file(book, "loan_events", [make_payment(9, at("2023-02-10"), 90.0)])
    with stopped_while_writing("monthly_statement"):
        month_end_close_run(spark, book, tmp_path, last_month=MARCH)
    store = Store(spark, tmp_path)
    assert (
        sorted(collect_rows(store.read("monthly_statement"))) == EXPECTED_STATEMENT[:2]
    )
    assert sorted(collect_rows(store.read("loan_postings"), "collected")) == [
        (0.0,),
        (45.0,),
    ]

    restated_df = month_end_close_run(spark, book, tmp_path, last_month=MARCH)
    assert collect_rows(restated_df, "collected", "written_off") == [
        (0.0, 0.0),
        (135.0, 0.0),
        (20.0, -10.0),
    ]
    as_reported_df = (
        Store(spark, tmp_path).find("month-end-2023-02").read("monthly_statement")
    )
    assert sorted(collect_rows(as_reported_df)) == EXPECTED_STATEMENT[:2]


def test_statement_is_empty_before_first_posting(spark, book):
    assert (
        collect_rows(month_end_close_run(spark, book, last_month=date(2022, 12, 1)))
        == []
    )


def test_loan_income_equals_payments_minus_principal_and_tax(
    spark, sample_book, tmp_path
):
    month_end_close_run(spark, sample_book, tmp_path, last_month=date(2030, 1, 1))
    income = F.sum(F.col("interest_earned") - F.col("written_off") + F.col("recovered"))
    income_df = (
        Store(spark, tmp_path).read("loan_postings").groupBy("loan_id").agg(income)
    )
    expected_sql = """
        select loan_id, coalesce(sum(amount), 0) - loan_amount - tax
        from loans left join (
            select distinct * from loan_events where kind = 'payment' and ts is not null
        ) using (loan_id)
        where loan_amount + tax + due_amount is not null and due_at > created_at
        group by loan_id, loan_amount, tax
    """
    assert dict(collect_rows(income_df)) == pytest.approx(
        dict(fetch_sql_rows(sample_book, expected_sql)), abs=1e-6
    )
