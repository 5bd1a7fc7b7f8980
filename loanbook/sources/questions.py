"""Ad-hoc SQL over the stored tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from loanbook.functions.times import timestamp_literal
from loanbook.policy import DEFAULT
from loanbook.sources.book import Book
from loanbook.sources.schemas import STORED_TABLES

# Salt the join key to avoid skew from very large accounts. Client rows are replicated per salt.
LARGE_LOANS_QUERY = """
    with picked as (
        select loan_id, user_id, created_at, loan_amount, pmod(hash(loan_id), 4096) as salt
        from loans
        where status = :status and created_at >= :since and loan_amount >= :min_amount
    ), clients as (
        select user_id, salt, batch, user_email
        from (select distinct user_id, salt from picked)
        join borrowers using (user_id)
        left join user_details using (user_id)
    )
    select loan_id, user_id, created_at, loan_amount, batch, user_email
    from picked
    join clients using (user_id, salt)
"""
RECENT_DEFAULTS_PARAMS = {
    "status": DEFAULT,
    "since": datetime(2023, 1, 1),
    "min_amount": 1000,
}


def run_query(book: Book, query: str, parameters: Mapping[str, object]) -> DataFrame:
    """Run a Spark SQL query against the book's ``borrowers``, ``loans`` and ``user_details``.

    Use ``:name`` for named parameters. Values are bound and never parsed as SQL. A naive
    ``datetime`` is treated as wall-clock time, matching the timestamps in the tables.
    """
    for table in STORED_TABLES:
        book.read(table).createOrReplaceTempView(table.name)
    sql_args = {
        name: (
            timestamp_literal(value)
            if isinstance(value, datetime) and not value.tzinfo
            else value
        )
        for name, value in parameters.items()
    }
    return book.spark.sql(query, args=sql_args)
