"""Business-day arithmetic over the business calendar table.

Business days are numbered by a running count.  The count is computed per
year and offset by the totals of earlier years, so no step needs the whole
calendar in one task; the per-year totals are one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..frames import conform


def business_day_ordinals(calendar: DataFrame) -> DataFrame:
    """Each calendar date with ``ordinal``: the number of business days <= date."""
    cal = calendar.select("date", "is_business_day").withColumn("_year", F.year("date"))
    is_bd = F.col("is_business_day").cast("int")
    per_year = cal.groupBy("_year").agg(F.sum(is_bd).alias("_year_days"))
    offsets = per_year.select(
        "_year",
        (F.sum("_year_days").over(Window.orderBy("_year")) - F.col("_year_days")).alias("_offset"),
    )
    running = cal.withColumn(
        "_in_year", F.sum(is_bd).over(Window.partitionBy("_year").orderBy("date"))
    )
    return running.join(F.broadcast(offsets), "_year").select(
        "date", "is_business_day", (F.col("_in_year") + F.col("_offset")).alias("ordinal")
    )


def shift_business_days(calendar: DataFrame, n: int) -> DataFrame:
    """Each calendar date moved by ``n`` business days (strictly before or after).

    NULL when the calendar holds too few business days on that side.
    """
    ords = business_day_ordinals(calendar)
    if n == 0:
        return conform(ords.select("date", F.col("date").alias("shifted_date")), "date date, shifted_date date")
    before = F.col("ordinal") - F.col("is_business_day").cast("int")
    target = before + (n + 1) if n < 0 else F.col("ordinal") + n
    business = ords.where("is_business_day").select(
        F.col("ordinal").alias("_target"), F.col("date").alias("shifted_date")
    )
    out = ords.select("date", target.alias("_target")).join(business, "_target", "left")
    return conform(out, "date date, shifted_date date")
