"""Month-end accounting close pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.times import first_of_month
from loanbook.policy import resolve_business_time
from loanbook.reports import accounts
from loanbook.sources.book import Book
from loanbook.sources.store import Store
from loanbook.workspace import materialize_as_parquet


def month_end_close_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_month: date | None = None,
) -> DataFrame:
    """Post each loan's interest, payments and write-off by month; return the monthly statement.

    ``last_month`` is any day of the last month to close, by default the latest complete month.
    ``loan_postings``, ``monthly_statement``, ``unposted_loans`` and ``unposted_payments`` come from
    one snapshot and are published atomically. A close restates all months, so late-arriving
    payments are posted to the month they were made and reruns are idempotent. The output of an
    earlier close remains available in its release, ``month-end-YYYY-MM``.
    """
    last_month = (
        first_of_month(last_month)
        if last_month
        else first_of_month(resolve_business_time(), -1)
    )
    book = Book(spark, data_dir)
    is_valid = F.isnull("reason")
    loans = accounts.validate_loans(book.loans)
    payments = materialize_as_parquet(
        accounts.validate_payments(book.loan_events, loans)
    )
    postings = accounts.postings(
        loans.filter(is_valid), payments.filter(is_valid), last_month
    )

    with Store(spark, out_dir).release(f"month-end-{last_month:%Y-%m}") as release:
        posted, _, _ = release.replace_all(
            loan_postings=postings,
            unposted_loans=loans.filter(~is_valid),
            unposted_payments=payments.filter(~is_valid).drop("due_at"),
        )
        statement = release.replace(
            "monthly_statement", accounts.build_monthly_statement(posted, last_month)
        )
    return statement.orderBy("month_start")
