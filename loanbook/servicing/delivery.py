"""Email deliverability checks based on the log of delivery attempts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import first_matching_label, has_status
from loanbook.functions.money import zero_if_null, percent
from loanbook.functions.times import day_of
from loanbook.policy import DELIVERED

# The baseline for a run is the median of the preceding runs. A run is truncated if its attempts
# fall below this fraction of it, and an outage if its failure rate exceeds it by these points.
RECENT_RUNS = 5
TRUNCATED_RUN_THRESHOLD = 0.75
OUTAGE_THRESHOLD_POINTS = 10

EMAIL_PATTERN = r"\A[^@\s]+@[^@\s.]+(?:\.[^@\s.]+)++\z"
UNDELIVERABLE_MIN_ATTEMPTS = 3


def check_run_health(mail_log: DataFrame, today: date, interval_days: int) -> DataFrame:
    """Return attempts, failures and health flags per reminder run, including ``skipped`` runs.

    A run is expected ``interval_days`` after the previous one, up to the day before ``today``.
    The first run has a baseline of zero for both attempts and failure rate, so it is never
    flagged as truncated. The unpartitioned windows process only one row per day.
    """
    run_window = Window.orderBy("run_date")

    def baseline(name: str, lower_is_better: bool) -> Column:
        """Return the median of recent runs, using the better middle value for an even count."""
        recent = F.collect_list(name).over(run_window.rowsBetween(-RECENT_RUNS, -1))
        median_index = F.floor((F.size(recent) - 1) / 2).cast("int")
        return zero_if_null(
            F.get(F.sort_array(recent, asc=lower_is_better), median_index)
        )

    attempts = F.col("attempts")
    run_date = F.col("run_date")
    gap_end = F.date_sub(F.lead(run_date).over(run_window), interval_days)
    last_due = F.greatest(
        run_date, F.coalesce(gap_end, F.lit(today - timedelta(days=1)))
    )
    flags = {
        "cut_short": attempts < baseline("attempts", False) * TRUNCATED_RUN_THRESHOLD,
        "outage": F.col("failure_rate")
        > baseline("failure_rate", True) + OUTAGE_THRESHOLD_POINTS,
    }
    scheduled_dates = F.sequence(
        run_date, "last_due", F.make_interval(days=F.lit(interval_days))
    )
    has_run = F.col("due") == run_date
    return (
        mail_log.select("mail_id", "status", day_of("sent_at").alias("run_date"))
        .distinct()
        .groupBy("run_date")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~has_status(DELIVERED)).alias("failures"),
        )
        .withColumn("failure_rate", percent("failures", "attempts"))
        .withColumns({**flags, "last_due": last_due})
        .withColumn("due", F.explode(scheduled_dates))
        .select(
            F.col("due").alias("run_date"),
            *[
                F.when(has_run, F.col(c)).otherwise(0).alias(c)
                for c in ("attempts", "failures")
            ],
            F.when(has_run, F.col("failure_rate")).alias("failure_rate"),
            *[(has_run & F.col(flag)).alias(flag) for flag in flags],
            (~has_run).alias("skipped"),
        )
    )


def undeliverable_contacts(
    user_details: DataFrame,
    mail_log: DataFrame,
    min_attempts: int = UNDELIVERABLE_MIN_ATTEMPTS,
) -> DataFrame:
    """Return accounts with an undeliverable email address and the first matching ``problem``.

    An address is labeled ``always_fails`` after at least ``min_attempts`` attempts with no
    delivery. Only failures for the current address count, so correcting it clears the account.
    """
    failing_addresses = (
        mail_log.select(
            "mail_id", "user_id", F.col("recipient").alias("user_email"), "status"
        )
        .distinct()
        .groupBy("user_id", "user_email")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(has_status(DELIVERED)).alias("reached"),
        )
        .filter((F.col("attempts") >= min_attempts) & ~F.col("reached"))
    )
    email = F.col("user_email")
    problem = first_matching_label(
        {
            "missing": email.isNull() | (F.trim(email) == ""),
            "malformed": ~F.trim(email).rlike(EMAIL_PATTERN),
            "always_fails": F.col("attempts").isNotNull(),
        }
    )
    return (
        user_details.join(failing_addresses, ["user_id", "user_email"], "left")
        .select("user_id", "user_email", "phone_number", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
