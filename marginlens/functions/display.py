"""Display formatting for sheets and messages.

Reports show numbers as text: money with thousands separators, margins as
percentages with one decimal, item numbers without decimals or leading zeros,
dates as month/day/year. Each helper is a native Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginlens.functions.parsing import EXACT_INTEGER_LIMIT, NUMBER_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """Whole-unit money with comma thousands separators ('-1,234,567'); null stays null."""
    return F.format_number(_col(c), 0)


def percent_text(c: Column | str) -> Column:
    """A fractional margin as a percentage with one decimal ('12.3%', '-0.0%'); null stays null."""
    value = _col(c)
    return F.when(value.isNotNull(), F.format_string("%.1f%%", value * F.lit(100.0)))


def date_text(c: Column | str) -> Column:
    """A date as 'MM/dd/yyyy'; null stays null."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def item_number_text(c: Column | str) -> Column:
    """Display form of an item number.

    Numeric text (by the measure parse rule) below 2^53 in absolute value is
    truncated toward zero and written as a plain integer, so '123.0' and '00123'
    both read '123'. Other text, and integers too large for a double to hold
    exactly, stay as typed.
    """
    raw = _col(c)
    text = F.trim(raw)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    exact = value.isNotNull() & (F.abs(value) < F.lit(EXACT_INTEGER_LIMIT))
    return F.when(exact, value.cast("long").cast("string")).otherwise(raw)


def period_label(c: Column | str) -> Column:
    """A month as 'Mon, yyyy' in English ('Mar, 2026')."""
    return F.date_format(_col(c), "MMM, yyyy")


def blank_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))
