"""Payment reminder eligibility, scheduling and detection of missed reminders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import first_matching_label, has_status
from loanbook.functions.money import zero_if_null
from loanbook.functions.times import day_of, timestamp_literal, whole_days
from loanbook.operators.joins import lookup_join
from loanbook.policy import DELIVERED, ONGOING

# Minimum days until due -> days between reminders. Below the lowest threshold, send daily.
CADENCE = {60: 14, 14: 7, 7: 3}


def not_yet_due(as_of: datetime) -> Column:
    """Return a predicate matching loans due strictly after ``as_of``."""
    return F.col("due_at") > timestamp_literal(as_of)


def payments_due(
    user_details: DataFrame, loans: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ongoing, not-yet-due loans that have a contact row, with whole days until due."""
    upcoming = loans.filter(has_status(ONGOING) & not_yet_due(as_of))
    contacts = user_details.select("user_id", "user_name", "user_email")
    due_in = whole_days(timestamp_literal(as_of), "due_at").alias("due_in")
    return lookup_join(upcoming, contacts, "user_id", spread_by="loan_id").select(
        "loan_id", *contacts.columns, "due_amount", "due_at", due_in
    )


def reminder_cadence(
    upcoming: DataFrame, mail_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the reminder interval and a ``send_today`` flag to the output of :func:`payments_due`."""
    last_deliveries = (
        mail_log.filter(
            has_status(DELIVERED) & (F.col("sent_at") < timestamp_literal(as_of))
        )
        .groupBy("loan_id")
        .agg(F.max("sent_at").alias("last_sent_at"))
    )
    tiers = [
        F.when(F.col("due_in") >= cutoff, interval)
        for cutoff, interval in CADENCE.items()
    ]
    frequency = F.coalesce(*tiers, F.lit(1))
    days_since_sent = F.datediff(F.lit(as_of.date()), day_of("last_sent_at"))
    return upcoming.join(last_deliveries, "loan_id", "left").select(
        *upcoming.columns,
        frequency.alias("frequency_days"),
        "last_sent_at",
        (days_since_sent.isNull() | (days_since_sent >= frequency)).alias("send_today"),
    )


def missed_reminders(
    loans: DataFrame, user_details: DataFrame, mail_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ongoing loans that are not receiving reminders, with the first matching reason."""
    contacts = user_details.select("user_id", F.lit(True).alias("has_contact"))
    ongoing = loans.filter(has_status(ONGOING))
    reason = first_matching_label(
        {
            "outside_schedule": F.col("due_at").isNull() | ~not_yet_due(as_of),
            "no_contact": F.col("has_contact").isNull(),
            "never_attempted": F.col("last_attempt_at").isNull(),
            "last_failed": F.col("failures_in_row") > 0,
        }
    )
    return (
        lookup_join(ongoing, contacts, "user_id", "left", spread_by="loan_id")
        .join(_summarize_delivery_attempts(mail_log), "loan_id", "left")
        .withColumns(
            {"reason": reason, "failures_in_row": zero_if_null("failures_in_row")}
        )
        .filter(F.col("reason").isNotNull())
        .select("loan_id", "user_id", "reason", "failures_in_row", "last_attempt_at")
    )


def _summarize_delivery_attempts(mail_log: DataFrame) -> DataFrame:
    """Compute each loan's last attempt time and failures since its last success, without a sort."""
    attempt_key = F.struct("sent_at", "mail_id")
    successes = (
        mail_log.filter(has_status(DELIVERED))
        .groupBy("loan_id")
        .agg(F.max(attempt_key).alias("last_success"))
    )
    attempts = mail_log.select("loan_id", "sent_at", "mail_id").distinct()
    is_after_last_success = F.col("last_success").isNull() | (
        attempt_key > F.col("last_success")
    )
    return (
        lookup_join(
            attempts, successes, "loan_id", "left", spread_by="mail_id", probe=mail_log
        )
        .groupBy("loan_id")
        .agg(
            F.count_if(is_after_last_success).alias("failures_in_row"),
            F.max("sent_at").alias("last_attempt_at"),
        )
    )
