"""The calendar dimension (dim_dates): one row per day with week, month and quarter.

Weeks are ISO weeks (Monday to Sunday, week 1 holds the first Thursday); month and quarter
are integers.  The calendar has no year column, so measures group by the start dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default calendar range of the warehouse's date seed.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)

CALENDAR_COLUMNS = [
    "calendar_week",
    "calendar_month",
    "calendar_quarter",
    "calendar_week_start_date",
    "calendar_week_end_date",
    "calendar_month_start_date",
    "calendar_month_end_date",
    "calendar_quarter_start_date",
    "calendar_quarter_end_date",
]


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError("calendar end precedes its start")
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date"))
    week_start = F.date_trunc("week", F.col("date")).cast("date")
    month_start = F.trunc(F.col("date"), "month")
    quarter_start = F.trunc(F.col("date"), "quarter")
    return base.select(
        "date",
        F.weekofyear("date").alias("calendar_week"),
        F.month("date").alias("calendar_month"),
        F.quarter("date").alias("calendar_quarter"),
        week_start.alias("calendar_week_start_date"),
        F.date_add(week_start, 6).alias("calendar_week_end_date"),
        month_start.alias("calendar_month_start_date"),
        F.last_day("date").alias("calendar_month_end_date"),
        quarter_start.alias("calendar_quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("calendar_quarter_end_date"),
    )


def attach_calendar(df: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """Left join the calendar columns on ``date_col``; unmatched rows keep NULL columns."""
    cal = dates.withColumnRenamed("date", "_cal_date")
    return df.join(cal, F.col(date_col) == F.col("_cal_date"), "left").drop("_cal_date")
