"""End-of-day close pipeline."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.changes import loans, steps, totals
from loanbook.changes.amendment import BookTransaction
from loanbook.functions.times import timestamp_literal
from loanbook.operators.keyed import union_all, upsert
from loanbook.policy import DEFAULT, PAID, resolve_business_time
from loanbook.sources.schemas import LOANS
from loanbook.workspace import materialize_as_parquet


def daily_close_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Atomically merge staged loans, update statuses and deny defaulters; return counts per step.

    Equivalent to running ``merge_staged_loans``, ``close_day_statuses`` and ``deny_defaulters`` in
    order and refreshing the monthly report, all in one transaction, so readers never see a new
    default whose client can still borrow. Rows staged after ``as_of`` are left for a later close.
    ``as_of`` defaults to the end of the business day or the current time, whichever is earlier.
    """
    end_of_day = datetime.combine(
        resolve_business_time().date() + timedelta(days=1), time.min
    )
    as_of = as_of or min(end_of_day, datetime.now())
    transaction = BookTransaction(spark, data_dir, out_dir)
    book = transaction.book

    staged = book.staged_loans.filter(F.col("staged_at") <= timestamp_literal(as_of))
    validated = loans.validate_staged_loans(staged, book.borrowers)
    ingested = steps.ingest_staged_loans(transaction, validated)
    to_close = materialize_as_parquet(
        loans.get_loans_to_close(upsert(book.loans, ingested, "loan_id"), as_of)
    )
    updates = materialize_as_parquet(
        upsert(ingested, loans.close_day(to_close, as_of), "loan_id")
    )
    merged_loans = upsert(book.loans, updates, "loan_id")

    transaction.change(LOANS, updates)
    transaction.replace(totals.REPORT, totals.build_monthly_report(merged_loans))
    status_changes = steps.log_status_changes(transaction, to_close, as_of)
    denied_clients = steps.deny_and_log_defaulters(transaction, merged_loans, as_of)
    transaction.publish(f"daily-close-{as_of:%Y-%m-%d}")

    affected_by_step = {
        "staged_rows_rejected": validated.filter(F.col("reason").isNotNull()),
        "loans_merged": ingested,
        "loans_paid": status_changes.filter(F.col("new_status") == PAID),
        "loans_defaulted": status_changes.filter(F.col("new_status") == DEFAULT),
        "clients_denied": denied_clients,
    }
    return union_all(
        df.agg(F.lit(step).alias("step"), F.count("*").alias("records"))
        for step, df in affected_by_step.items()
    )
