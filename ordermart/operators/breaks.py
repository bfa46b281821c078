"""Days on which a daily series shifts to another level, by cumulative sums.

Orders are first summed to one row for each day.  What is left is as long as the calendar, so each series is
searched in one group.  Values are fractions: a series without any shift is then never split by rounding.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.quality import CHECKS, violation_counts

ROWS = "rows"


def stretches(values: list[Fraction], c: Fraction) -> list[tuple[int, int]]:
    """Start and end of each unbroken stretch of a series, in order.

    A series breaks where its sum so far lies furthest from what its mean would give, if that is more than
    `c` standard deviations times the root of its length; both parts are then searched in the same way.
    """
    found, left = [], [(0, len(values))]
    while left:
        start, end = left.pop()
        own = values[start:end]
        total, so_far, best, at = sum(own), Fraction(0), Fraction(0), 0
        for k, value in enumerate(own, 1):
            so_far += value
            if (distance := abs(so_far * len(own) - total * k)) > best:
                best, at = distance, k
        # both sides squared, and multiplied by the squared length
        spread = sum(value * value for value in own) * len(own) - total * total
        if best * best > c * c * spread * len(own):
            left += [(start + at, end), (start, start + at)]
        else:
            found.append((start, end))
    return found


def daily_series(mart: DataFrame) -> DataFrame:
    """For each `metric` and `day` a value as `part` / `whole`: the mart's rows, and each check's share of violations."""
    by_row = [check for check in CHECKS if check.flag is not None]
    days = violation_counts(mart.where("order_date IS NOT NULL"), by_row, ["order_date"])
    shares = [F.struct(F.lit(check.check_type).alias("metric"), F.col(check.key).alias("part"), F.col("rows_count").alias("whole")) for check in by_row]
    violations = days.select(F.col("order_date").alias("day"), F.explode(F.array(*shares)).alias("value")).select("value.metric", "day", "value.part", "value.whole")
    span = days.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    counts = calendar.join(days, "order_date", "left")
    return violations.union(counts.select(F.lit(ROWS), "order_date", F.coalesce("rows_count", F.lit(0)), F.lit(1)))


def daily_breaks(mart: DataFrame, c: float = 1.63) -> DataFrame:
    """The unbroken stretches of each daily series, with their length and mean."""
    limit = Fraction(str(c))

    def search(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        values = [Fraction(int(part), int(whole)) for part, whole in zip(series["part"], series["whole"])]
        days, metric = series["day"].tolist(), series["metric"].iloc[0]
        rows = [(metric, days[a], days[b - 1], b - a, float(sum(values[a:b]) / (b - a))) for a, b in stretches(values, limit)]
        return pd.DataFrame(rows, columns=["metric", "first_day", "last_day", "days", "mean_value"])

    return daily_series(mart).groupBy("metric").applyInPandas(search, "metric string, first_day date, last_day date, days bigint, mean_value double")
