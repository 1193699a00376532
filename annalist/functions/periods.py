"""Shapes of sub-annual period texts and their year, month and quarter parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY_SHAPE = r"\A[0-9]{4}-[0-9]{2}\z"
ANY_QUARTER = r"\A[0-9]{4}-[A-Za-z][0-9]\z"
#: The letter before the quarter number, as in 2024-T3.
QUARTER_MARKER = "T"


def shape_ok(period: Column, period_type: Column, markers: str = QUARTER_MARKER) -> Column:
    """Whole-text shape check for the series' grain; anchors ignore no newline.

    ``markers`` are the letters that may stand before the number of a quarter.
    """
    quarterly = period.rlike(ANY_QUARTER) & quarter_letter(period).isin(*markers)
    return (F.when(period_type == "monthly", period.rlike(MONTHLY_SHAPE))
            .when(period_type == "quarterly", quarterly)
            .otherwise(F.lit(False)))


def quarter_letter(period: Column) -> Column:
    return F.substring(period, 6, 1)


def period_year(period: Column) -> Column:
    return F.substring(period, 1, 4).cast("int")


def period_month(period: Column) -> Column:
    return F.substring(period, 6, 2).cast("int")


def period_quarter(period: Column) -> Column:
    return F.substring(period, 7, 1).cast("int")


def shape_outcome(period: Column, period_type: Column) -> Column:
    """shape_ok, other_marker (quarterly with a letter other than T), malformed, unknown_series."""
    return (F.when(period_type.isNull(), "unknown_series")
            .when(shape_ok(period, period_type), "shape_ok")
            .when((period_type == "quarterly") & period.rlike(ANY_QUARTER), "other_marker")
            .otherwise("malformed"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
