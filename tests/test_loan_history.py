"""Tests for reconstructing loan history from a synthetic loan book."""

from datetime import timedelta

import pytest

from loanbook.changes import loan_history
from loanbook.sources.schemas import LOANS
from tests.helpers import (
    AS_OF,
    at,
    make_dataframe,
    physical_plan,
    collect_rows,
    write_book,
)

ISSUE, MIDWAY, DUE, LATE = map(
    at, ["2023-01-01", "2023-02-01", "2023-04-01", "2023-05-01"]
)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_loan(loan_id, created_at=ISSUE, due_at=DUE, paid_at=None):
    dates = {"created_at": created_at, "due_at": due_at, "paid_at": paid_at}
    return {
        "loan_id": loan_id,
        "user_id": 7,
        "status": "odd",
        "amount_paid": 999.0,
        **dates,
    }


def make_payment(event_id, loan_id, ts, amount, kind="payment"):
    return {
        "event_id": event_id,
        "loan_id": loan_id,
        "kind": kind,
        "ts": ts,
        "amount": amount,
    }


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    loans = [
        make_loan(1, paid_at=LATE),
        make_loan(2, due_at=None),
        make_loan(3, paid_at=ISSUE - ONE_MICROSECOND),
        make_loan(4, created_at=AS_OF, due_at=AS_OF + ONE_MICROSECOND),
        make_loan(5, created_at=AS_OF + ONE_MICROSECOND),
        make_loan(6, created_at=None),
    ]
    events = [
        make_payment(1, 1, ISSUE - ONE_MICROSECOND, 5.0),
        *[make_payment(2, 1, MIDWAY, 10.005)] * 2,
        make_payment(3, 1, LATE, 85.0),
        make_payment(4, 1, LATE, 100.0, kind="paid"),
        make_payment(5, 2, MIDWAY, 30.0),
        make_payment(6, 2, MIDWAY, -30.0),
        make_payment(7, 2, DUE, 0.004),
        make_payment(8, 2, LATE, 0.001),
        make_payment(9, 2, LATE + ONE_MICROSECOND, None),
        make_payment(10, 2, None, 50.0),
        make_payment(11, 4, AS_OF + ONE_MICROSECOND, 50.0),
        make_payment(12, 404, MIDWAY, 50.0),
    ]
    return write_book(
        tmp_path_factory.mktemp("history"), loans=loans, loan_events=events
    )


def test_skewed_loan_is_split_and_running_totals_are_correct(spark):
    timestamps = [ISSUE + timedelta(minutes=n) for n in range(3000)]
    events = [make_payment(n, 1, ts, 1.0) for n, ts in enumerate(timestamps)]
    loans_df = make_dataframe(spark, "loans", [make_loan(1, due_at=timestamps[1000])])
    history_df = loan_history.build_loan_history(
        loans_df, make_dataframe(spark, "loan_events", events), AS_OF
    )
    assert "_carried" in physical_plan(history_df)
    assert sorted(
        collect_rows(history_df, "version_no", "valid_to", "status", "amount_paid")
    ) == [
        (n + 1, valid_to, "ongoing" if n < 1000 else "default", n + 1.0)
        for n, valid_to in enumerate([*timestamps[1:], None])
    ]
