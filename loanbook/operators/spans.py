"""Daily totals over date intervals, without exploding each interval into one row per day.

A span is a row representing a half-open date interval, from ``start`` (inclusive) to ``end``
(exclusive). A null ``end`` means the span is open-ended.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import zero_if_null


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def clip(self, spans: DataFrame) -> DataFrame:
        """Clip spans to the period, dropping those that do not overlap it or have a null start."""
        bounds = {
            "start": F.greatest("start", F.lit(self.first)),
            "end": F.least("end", F.lit(self.last + timedelta(days=1))),
        }
        valid_spans = spans.filter(F.col("start").isNotNull())
        return valid_spans.withColumns(bounds).filter(F.col("start") < F.col("end"))

    def daily_totals(self, spans: DataFrame, /, **totals: Column) -> DataFrame:
        """Compute additive aggregates over the spans covering each ``day``; 0 if there are none.

        Each span emits a positive delta on its start date and a negative delta on its end date.
        The daily total is the running sum of these deltas, over a window with one row per day.
        """
        grouped = self.clip(spans).groupBy("start", "end")
        span_totals = grouped.agg(
            *[total.alias(name) for name, total in totals.items()]
        )
        start_event = F.struct(F.col("start").alias("day"), F.lit(1).alias("sign"))
        end_event = F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign"))
        offsets = spans.sparkSession.range(
            (self.last - self.first).days + 1, numPartitions=1
        )
        calendar = offsets.select(
            (F.lit(self.first) + F.col("id").cast("int")).alias("day")
        )
        daily_deltas = (
            span_totals.select(F.inline(F.array(start_event, end_event)), *totals)
            .unionByName(calendar, allowMissingColumns=True)
            .filter(F.col("day") <= self.last)
            .groupBy("day")
            .agg(*[F.sum(F.col(name) * F.col("sign")).alias(name) for name in totals])
        )
        window = Window.orderBy("day")
        return daily_deltas.select(
            "day",
            *[zero_if_null(F.sum(name).over(window)).alias(name) for name in totals],
        )

    def without_overlap(self, spans: DataFrame, key: str) -> DataFrame:
        """Return non-overlapping spans that cover the same days of the period for each ``key``.

        Counting these per day gives an exact distinct count of keys. Spans with the same start
        are merged first, so a key's window holds at most one row per day of the period.
        """
        window = Window.partitionBy(key).orderBy("start")
        max_prior_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.clip(spans)
            .groupBy(key, "start")
            .agg(F.max("end").alias("end"))
            .withColumn("start", F.greatest("start", max_prior_end))
            .filter(F.col("start") < F.col("end"))
        )
