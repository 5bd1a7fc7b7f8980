"""Time series reports: loan activity, open loans, cash flow and arrears roll rates."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import first_matching_label, has_kind
from loanbook.functions.money import (
    exact_sum,
    zero_if_null,
    percent,
    sum_where,
    round_two_places,
)
from loanbook.functions.times import (
    closing_day,
    day_of,
    days,
    timestamp_literal,
    just_before,
    month_from_number,
    month_number,
)
from loanbook.operators.keyed import union_all
from loanbook.operators.spans import Period
from loanbook.policy import ISSUED, PAYMENT
from loanbook.workspace import checkpoint

# Exclusive upper bound of each state, in days past due. The first matching state applies.
ARREARS_STATES = {"current": 0, "late_30": 30, "late_60": 60, "late_90": 90}


def daily_activity(loans: DataFrame, after: date) -> DataFrame:
    """Aggregate loans issued and loans repaid strictly after ``after``, by ``day``.

    Timestamps are rounded up to midnight, so filtering on ``day`` greater than a given date
    selects exactly the activity after that date's midnight.
    """

    def aggregate_by_day(
        ts_col: str, amount_col: str, count_col: str, total_col: str
    ) -> DataFrame:
        return (
            loans.filter(F.col(ts_col) > timestamp_literal(after))
            .groupBy(closing_day(ts_col).alias("day"))
            .agg(F.count("*").alias(count_col), exact_sum(amount_col).alias(total_col))
        )

    issued = aggregate_by_day(
        "created_at", "loan_amount", "loan_issued", "total_issued_amount"
    )
    repaid = aggregate_by_day(
        "paid_at", "amount_paid", "loan_paid", "total_paid_amount"
    )
    return union_all([issued, repaid])


def total_activity(activity: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`daily_activity` into exactly one row."""
    return activity.agg(
        zero_if_null(F.sum("loan_issued")).alias("loan_issued"),
        F.sum("total_issued_amount").cast("double").alias("total_issued_amount"),
        zero_if_null(F.sum("loan_paid")).alias("loan_paid"),
        F.sum("total_paid_amount").cast("double").alias("total_paid_amount"),
    )


def recent_activity(loans: DataFrame, as_of: datetime, lookback_days: int) -> DataFrame:
    """Sum loans issued and repaid since ``lookback_days`` before ``as_of``, with no upper bound."""
    cutoff = timestamp_literal(as_of - timedelta(days=lookback_days))
    recently_issued = F.col("created_at") > cutoff
    recently_repaid = F.col("paid_at") > cutoff

    def sum_if(condition: Column, amount_col: str) -> Column:
        return exact_sum(F.when(condition, F.col(amount_col))).cast("double")

    return loans.filter(recently_issued | recently_repaid).agg(
        F.count_if(recently_issued).alias("loan_issued"),
        sum_if(recently_issued, "loan_amount").alias("total_issued_amount"),
        F.count_if(recently_repaid).alias("loan_paid"),
        sum_if(recently_repaid, "amount_paid").alias("total_paid_amount"),
    )


def rolling_activity(
    loans: DataFrame, period: Period, lookbacks: tuple[int, ...]
) -> DataFrame:
    """Compute activity over each trailing window ending at each midnight in ``period``.

    Each loan contributes for the length of the window. A client is counted again only once
    their previous loan has left the window, which makes the distinct client count additive too.
    """
    cutoff = period.first - timedelta(days=max(lookbacks))
    borrowing_days = (
        loans.filter(
            F.col("created_at").between(
                timestamp_literal(cutoff), timestamp_literal(period.last)
            )
        )
        .select("user_id", closing_day("created_at").alias("day"))
        .distinct()
        .withColumn(
            "previous_day",
            F.lag("day").over(Window.partitionBy("user_id").orderBy("day")),
        )
        .groupBy("day", "previous_day")
        .agg(F.count("*").alias("borrowing_clients"))
    )
    activity = checkpoint(union_all([daily_activity(loans, cutoff), borrowing_days]))
    aggregations = {
        name: F.sum(name) for name in activity.drop("day", "previous_day").columns
    }

    def compute_rolling_totals(window_days: int) -> DataFrame:
        start = F.greatest("day", F.date_add("previous_day", window_days))
        spans = activity.withColumns(
            {"start": start, "end": F.date_add("day", window_days)}
        )
        return period.daily_totals(spans, **aggregations).select(
            F.col("day").alias("report_date"),
            F.lit(window_days).alias("lookback_days"),
            "loan_issued",
            round_two_places("total_issued_amount").alias("total_issued_amount"),
            "borrowing_clients",
            "loan_paid",
            round_two_places("total_paid_amount").alias("total_paid_amount"),
        )

    return union_all(map(compute_rolling_totals, lookbacks))


def daily_open_book(loans: DataFrame, period: Period) -> DataFrame:
    """Compute daily open loans, open principal, overdue loans and clients with an open loan.

    A loan is open from its issue date until the day it is paid, regardless of status.
    """
    open_spans = period.clip(
        loans.withColumns({"start": day_of("created_at"), "end": day_of("paid_at")})
    )
    overdue_spans = open_spans.filter(F.col("due_at").isNotNull()).withColumn(
        "start", F.greatest("start", day_of("due_at"))
    )
    spans = union_all(
        [
            open_spans.select("start", "end", "loan_amount", F.lit(1).alias("loan")),
            overdue_spans.select("start", "end", F.lit(1).alias("overdue")),
            period.without_overlap(open_spans, "user_id"),
        ]
    )
    daily = period.daily_totals(
        spans,
        open_loans=F.count("loan"),
        open_principal=exact_sum("loan_amount"),
        overdue_loans=F.count("overdue"),
        open_clients=F.count("user_id"),
    )
    rounded = daily.withColumn("open_principal", round_two_places("open_principal"))
    return rounded.withColumnRenamed("day", "book_date")


def cash_movements(events: DataFrame) -> DataFrame:
    """Return disbursement and payment events that have a timestamp, without deduplicating."""
    return events.filter(has_kind(ISSUED, PAYMENT) & F.col("ts").isNotNull())


def monthly_cash_flow(events: DataFrame) -> DataFrame:
    """Compute monthly cash lent and received, and the peak funding requirement to date."""
    flows = (
        cash_movements(events)
        .select("event_id", "kind", "amount", month_number("ts").alias("month"))
        .distinct()
        .groupBy("month")
        .agg(
            sum_where(has_kind(ISSUED), "amount").alias("lent"),
            sum_where(has_kind(PAYMENT), "amount").alias("received"),
        )
    )
    # Fill gaps: each month also emits rows for the empty months before the next one with events.
    fill_until = F.coalesce(
        F.lead("month").over(Window.orderBy("month")) - 1, F.col("month")
    )
    has_events = F.col("month") == F.col("calendar_month")
    window = Window.orderBy("month_start")
    months = (
        flows.withColumn("until", fill_until)
        .withColumn("calendar_month", F.explode(F.sequence("month", "until")))
        .select(
            month_from_number("calendar_month").alias("month_start"),
            zero_if_null(F.when(has_events, F.col("lent"))).alias("lent"),
            zero_if_null(F.when(has_events, F.col("received"))).alias("received"),
        )
        .withColumn("net_flow", F.col("received") - F.col("lent"))
        .withColumn("cash_position", F.sum("net_flow").over(window))
        .withColumn(
            "capital_needed", F.greatest(-F.min("cash_position").over(window), F.lit(0))
        )
    )
    return months.withColumns(
        {name: round_two_places(name) for name in months.columns[1:]}
    )


def status_roll_rates(
    loans: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute month-over-month roll rates for loans unpaid at the start of each month.

    A loan's state history is determined by its transition months. Loans are grouped by history
    first, so only the few distinct histories are exploded into monthly rows.
    """
    first = month_number(F.lit(first_month))
    last = month_number(F.lit(last_month))

    def ceil_to_month(ts: Column) -> Column:
        return month_number(just_before(ts)) + 1

    def get_state(month: Column) -> Column:
        unpaid = {name: month < F.col(name) for name in ARREARS_STATES}
        return first_matching_label(
            {"paid": month >= F.col("paid_by"), **unpaid}, otherwise="lost"
        )

    state_histories = (
        loans.dropna(subset=["created_at", "due_at"])
        .groupBy(
            F.greatest(month_number("created_at") + 1, first).alias("seen_from"),
            ceil_to_month(F.col("paid_at")).alias("paid_by"),
            *[
                ceil_to_month(F.col("due_at") + days(days_past_due)).alias(name)
                for name, days_past_due in ARREARS_STATES.items()
            ],
        )
        .agg(F.count("*").alias("loan_count"))
        .withColumn("seen_until", F.least(F.col("paid_by") - 1, last))
        .filter(F.col("seen_from") <= F.col("seen_until"))
    )
    month = F.col("month")
    from_state_total = F.sum("loan_count").over(
        Window.partitionBy("month_start", "from_state")
    )
    return (
        state_histories.withColumn(
            "month", F.explode(F.sequence("seen_from", "seen_until"))
        )
        .groupBy(
            month_from_number(month).alias("month_start"),
            get_state(month).alias("from_state"),
            get_state(month + 1).alias("to_state"),
        )
        .agg(F.sum("loan_count").alias("loan_count"))
        .withColumn("roll_rate", percent("loan_count", from_state_total))
    )
