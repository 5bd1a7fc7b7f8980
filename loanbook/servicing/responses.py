"""Reminder effectiveness, measured by the payments that follow each reminder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import to_decimal
from loanbook.functions.times import days, elapsed_seconds, timestamp_literal
from loanbook.operators.keyed import union_all
from loanbook.operators.scans import min_before, scan, sum_before
from loanbook.policy import HISTORY_START

RESPONSE_WINDOW_DAYS = 2


def reminder_responses(emails: DataFrame, payments: DataFrame) -> DataFrame:
    """For each email, aggregate the payments on its loan in the two days after it was sent.

    ``emails`` has ``mail_id``, ``loan_id`` and ``sent_at``; ``payments`` has ``event_id``,
    ``loan_id``, ``ts`` and ``amount``. Both must already be deduplicated.

    A range join would pair every email of a high-volume loan with every nearby payment. Instead,
    each email adds a boundary row at both ends of its response window. Each loan's rows are
    scanned newest first, and the window total is the difference between the two running totals.
    """
    sent_at = F.col("sent_at")
    bounds = F.array(
        F.struct(sent_at.alias("at"), F.lit(1).alias("sign")),
        F.struct(
            (sent_at + days(RESPONSE_WINDOW_DAYS)).alias("at"), F.lit(-1).alias("sign")
        ),
    )
    rows = union_all(
        [emails.select("*", F.inline(bounds)), payments.withColumn("at", F.col("ts"))]
    )
    # Boundary rows have a null event_id, so they sort before payments with the same timestamp.
    timeline = scan(
        rows.withColumn(
            "newest_first", elapsed_seconds("at", timestamp_literal(HISTORY_START))
        ),
        by=["loan_id"],
        order=["newest_first", "event_id", "mail_id"],
        later_payments=sum_before(F.col("event_id").isNotNull().cast("int")),
        later_amount=sum_before(to_decimal("amount")),
        next_payment_at=min_before("ts"),
    )
    payment_count = F.sum(F.col("sign") * F.col("later_payments"))
    return (
        timeline.filter(F.col("mail_id").isNotNull())
        .groupBy("mail_id", "loan_id", "sent_at")
        .agg(
            payment_count.alias("payment_count"),
            F.sum(F.col("sign") * F.col("later_amount"))
            .cast("double")
            .alias("amount_received"),
            F.when(payment_count > 0, F.min("next_payment_at")).alias(
                "first_payment_at"
            ),
        )
    )
