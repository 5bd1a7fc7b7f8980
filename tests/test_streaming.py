"""Tests that streaming output is independent of input order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from loanbook.catalog import SECTIONS
from loanbook.sources.store import Store
from loanbook.streaming import jobs, runner
from tests.helpers import (
    AS_OF,
    SimulatedCrash,
    assert_matches_sql,
    append_parquet_file,
    make_dataframe,
    collect_rows,
    settings,
)

FEEDS = ["loan_events", "borrower_requests", "mail_log"]
MAIN_TABLES = {
    "weekly_activity_stream": "weekly_activity",
    "loan_balance_stream": "loan_balances",
    "loan_event_ingest_stream": "clean_events",
    "issuance_alert_stream": "issuance_alerts",
    "overdue_alert_stream": "overdue_alerts",
    "client_change_stream": "borrowers",
    "reminder_response_stream": "reminder_responses",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def make_event(event_id, kind, days_ago, loan_id=1):
    event_time = AS_OF - timedelta(days=days_ago)
    ids = {"event_id": event_id, "loan_id": loan_id, "user_id": 1}
    return {**ids, "kind": kind, "ts": event_time, "amount": 10.0, "recorded_at": AS_OF}


def test_batch_replay_is_idempotent_after_crash_between_publish_and_checkpoint(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash("stopped after publishing")

    append_parquet_file(tmp_path, "loan_events", [make_event(1, "payment", 0)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after publishing"
    ):
        patch.setattr(runner.Stream, "_compact", simulate_crash)
        jobs.loan_event_ingest_stream(spark, tmp_path, tmp_path)
    append_parquet_file(
        tmp_path,
        "loan_events",
        [make_event(1, "payment", 0), make_event(2, "payment", 400)],
    )
    ingested_df = jobs.loan_event_ingest_stream(spark, tmp_path, tmp_path)
    assert sorted(collect_rows(ingested_df, "event_id", "is_late")) == [
        (1, False),
        (2, True),
    ]


def test_balance_stream_deduplicates_and_includes_late_events(spark, tmp_path):
    for events in (
        [make_event(1, "payment", 0)],
        [make_event(1, "payment", 0), make_event(2, "payment", 400)],
    ):
        append_parquet_file(tmp_path, "loan_events", events)
        balances_df = jobs.loan_balance_stream(spark, tmp_path, tmp_path)
    assert collect_rows(balances_df, "payment_count", "amount_paid") == [(2, 20)]


def test_running_stream_picks_up_new_files_and_denials(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Store(spark, tmp_path / "out").find(
            f"issuance-alerts-batch-{batch_id}"
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_parquet_file(tmp_path, "borrowers", [{"user_id": 1}])
    append_parquet_file(tmp_path, "loan_events", [make_event(1, "issued", 0)])
    denial = {"user_id": 1, "status": "denied", "denied_at": AS_OF - timedelta(days=1)}
    denied_df = make_dataframe(spark, "borrowers", [denial])
    with ThreadPoolExecutor(1) as pool:
        job = jobs.issuance_alert_stream
        future = pool.submit(
            job, spark, tmp_path, tmp_path / "out", interval="200 milliseconds"
        )
        try:
            wait_for_batch(0)
            Store(spark, tmp_path).publish("deny", {"borrowers": denied_df})
            append_parquet_file(tmp_path, "loan_events", [make_event(2, "issued", 0)])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_rows(future.result(), "event_id", "rule") == [(2, "after_denial")]


def test_reminders_and_payments_join_across_batches_in_either_arrival_order(
    spark, tmp_path
):
    def make_mail(mail_id, days_ago):
        delivery_fields = {
            "sent_at": AS_OF - timedelta(days=days_ago),
            "status": "Success",
        }
        return {"mail_id": mail_id, "loan_id": 1, "user_id": 1, **delivery_fields}

    batches = [
        (
            [make_mail(1, 10.25), make_mail(2, 6)],
            [make_event(1, "payment", 10.125), make_event(2, "payment", 4)],
        ),
        ([], [make_event(3, "payment", 8.25)]),
        ([make_mail(3, 5.5)], []),
    ]
    for mails, events in batches:
        append_parquet_file(tmp_path, "mail_log", mails)
        append_parquet_file(tmp_path, "loan_events", events)
        responses_df = jobs.reminder_response_stream(spark, tmp_path, tmp_path)
    assert dict(collect_rows(responses_df, "mail_id", "payment_count")) == {
        1: 2,
        2: 1,
        3: 1,
    }
    second_batch = Store(spark, tmp_path).find("reminder-responses-batch-1")
    assert collect_rows(second_batch.added("reminder_responses"), "mail_id") == [(1,)]


def test_out_of_order_insert_recomputes_subsequent_request_outcomes(spark, tmp_path):
    def make_request(request_id, op, days_ago):
        base_fields = {"requested_at": AS_OF - timedelta(days=days_ago), "user_id": 7}
        return {
            "request_id": request_id,
            "op": op,
            "batch": days_ago,
            "status": op,
            **base_fields,
        }

    def process_requests(*requests):
        append_parquet_file(tmp_path, "borrower_requests", requests)
        clients = collect_rows(
            jobs.client_change_stream(spark, tmp_path, tmp_path), "batch", "status"
        )
        outcomes_df = Store(spark, tmp_path).read("request_outcomes", "request_id")
        return clients, dict(collect_rows(outcomes_df, "request_id", "outcome"))

    append_parquet_file(tmp_path, "borrowers", [])
    initial_state = process_requests(
        make_request(1, "update", 2), make_request(2, "insert", 1)
    )
    assert initial_state == ([(1, "insert")], {1: "unknown_client", 2: "inserted"})
    final_state = process_requests(make_request(3, "insert", 3))
    assert final_state == (
        [(3, "update")],
        {1: "updated", 2: "duplicate_key", 3: "inserted"},
    )


def test_overdue_alerts_reflect_as_of_date_and_late_settlements(spark, tmp_path):
    def run_alert_stream(days_later):
        as_of = AS_OF + timedelta(days=days_later)
        alerts_df = jobs.overdue_alert_stream(spark, tmp_path, tmp_path, as_of=as_of)
        return dict(collect_rows(alerts_df, "loan_id", "settled_at"))

    initial_events = [
        make_event(1, "issued", 90),
        make_event(2, "issued", 89, 2),
        make_event(3, "paid", -3, 2),
    ]
    append_parquet_file(tmp_path, "loan_events", initial_events)
    assert run_alert_stream(0) == {1: None}
    assert run_alert_stream(1) == {1: None, 2: None}
    append_parquet_file(tmp_path, "loan_events", [make_event(4, "paid", 0)])
    assert run_alert_stream(3) == {2: AS_OF + timedelta(days=3)}
    assert run_alert_stream(0) == {}


def test_loans_settled_on_time_are_not_written_to_alert_table(
    spark, sample_book, tmp_path
):
    current_alerts_df = jobs.overdue_alert_stream(spark, sample_book, tmp_path)
    assert (
        Store(spark, tmp_path).read("overdue_alerts").count()
        == current_alerts_df.count()
        > 0
    )


@pytest.mark.parametrize("name", SECTIONS["Streams"])
def test_stream_without_input_files_returns_empty_table(
    spark, tmp_path, empty_book, name
):
    append_parquet_file(tmp_path, "borrowers", [])
    for feed in FEEDS:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert_matches_sql(SECTIONS["Streams"][name](spark, tmp_path), name, empty_book)
    assert all(
        spark.conf.get(setting, None) is None for setting in runner.STATE_STORE_SETTINGS
    )
