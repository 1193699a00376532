"""Parsing and classifying the value text of landed records.

Values travel as text, pass through a double and are stored as
``DECIMAL(20,4)``: Spark's double-to-decimal cast goes through the double's
shortest decimal text and rounds half away from zero, which is the storage rule.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from annalist.schemas import VALUE_TYPE

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; no blanks.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INFINITE = r"(?i)\A[+-]?inf(?:inity)?\z"
INTEGER = r"\A[+-]?[0-9]+\z"

# Magnitude from which a value no longer fits twenty digits with four decimals.
VALUE_LIMIT = 1e16


def is_nan_text(text: Column) -> Column:
    return F.lower(text) == F.lit("nan")


def is_number_text(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER)


def number(text: Column) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    return F.when(is_number_text(text), text.try_cast("double"))


def fits_storage(num: Column) -> Column:
    """True for finite numbers whose magnitude stays below the storage limit."""
    return num.isNotNull() & (F.abs(num) < F.lit(VALUE_LIMIT))


def stored_value(num: Column) -> Column:
    """A double as stored: its shortest decimal text rounded half away from zero."""
    return num.cast(VALUE_TYPE)


def integer(text: Column) -> Column:
    """The text as an INT when it is an integer literal that fits, else NULL."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def value_outcome(text: Column) -> Column:
    """Classify a landed value text; the first matching class wins."""
    num = text.try_cast("double")
    return (F.when(text.isNull(), "null")
            .when(F.length(text) == 0, "empty")
            .when(is_nan_text(text), "nan")
            .when(text.rlike(INFINITE), "infinite")
            .when(~is_number_text(text), "unparseable")
            .when(~(F.abs(num) < F.lit(VALUE_LIMIT)), "out_of_range")
            .otherwise("valid"))
