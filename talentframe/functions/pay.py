"""Column expressions for pay and industry-group codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paid hours in a year: an hourly wage times this is the annual pay.
HOURS_PER_YEAR = 1920


def annual_pay(pay_type: str = "pay_type", pay_rate: str = "pay_rate",
               hours: int = HOURS_PER_YEAR) -> Column:
    """Yearly pay of a position: wage times `hours`, salary as is, else NULL.

    The pay type must be exactly 'wage' or 'salary' (case and blanks count),
    and the arithmetic is 64-bit so the largest eight-digit wage does not
    overflow.
    """
    rate = F.col(pay_rate).cast("bigint")
    return (F.when(F.col(pay_type) == "wage", rate * F.lit(hours).cast("bigint"))
            .when(F.col(pay_type) == "salary", rate))


def is_priced_type(pay_type: str = "pay_type") -> Column:
    """True for the two pay types that have an annual scale."""
    return F.col(pay_type).isin("wage", "salary")


def group_id(code: str = "ind_id") -> Column:
    """Numeric industry-group id from a company's text code.

    Surrounding spaces and tabs are removed; what is left must be one to
    eight ASCII digits (leading zeros allowed), else the result is NULL.
    """
    trimmed = F.regexp_replace(F.col(code), r"^[ \t]+|[ \t]+$", "")
    return F.when(trimmed.rlike(r"^[0-9]{1,8}\z"), trimmed.cast("bigint"))
