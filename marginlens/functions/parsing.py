"""Parsing of measure text into numbers.

Extract sheets carry money and margins as typed text ("1234.56", "1,234", "$5",
"tbd", "23.4%"). The rule is strict: after trimming spaces the text must be an
optional sign, digits with an optional fraction (or a fraction alone) and an
optional exponent. Everything else, NaN and infinity included, is treated as
unparseable, and normalisation turns it into zero. All of this is plain Column
arithmetic so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric text: optional sign, digits with optional fraction or a bare
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Bounds of a signed 64-bit integer, as doubles (-2^63 and 2^63).
LONG_LOWER = -9.223372036854775808e18
LONG_UPPER = 9.223372036854775808e18

# Largest integer a double holds exactly (2^53); item numbers above it keep
# their typed text.
EXACT_INTEGER_LIMIT = 9007199254740992.0

MONEY_COLUMNS = ("gross_sales_ttm", "opp_to_floor", "opp_to_target")
MARGIN_COLUMNS = (
    "comm_margin_ttm",
    "last_comm_margin",
    "floor_margin",
    "target_margin",
    "start_margin",
    "customer_margin",
)
MEASURE_COLUMNS = MONEY_COLUMNS + MARGIN_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c: Column | str) -> Column:
    """The double value of numeric text, infinite when it is too large for a double; null for other text."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def whole_money(value: Column) -> Column:
    """A number as whole-unit money, rounded half to even, or null outside bigint."""
    value = F.rint(value)
    in_range = (value >= F.lit(LONG_LOWER)) & (value < F.lit(LONG_UPPER))
    return F.when(in_range, value.cast("long"))


def parse_number(c: Column | str) -> Column:
    """The double value of numeric text, or null when the text is not a finite number."""
    return finite(read_number(c))


def parse_money_value(c: Column | str) -> Column:
    """Whole-unit money, rounded half to even, or null when unparseable or outside bigint."""
    return whole_money(read_number(c))


def normalize_money(c: Column | str) -> Column:
    """Money as a bigint; anything that does not parse becomes 0."""
    return F.coalesce(parse_money_value(c), F.lit(0).cast("long"))


def normalize_margin(c: Column | str) -> Column:
    """Margin rounded half to even at three decimals; anything that does not parse becomes 0.

    The rounding works on the scaled binary value (x * 1000), which is what a
    half-to-even rounding of the double does; round(x, 3) rounds on the decimal
    expansion instead and gives different answers for ties such as 0.5015.
    """
    return _rounded_margin(read_number(c))


def _rounded_margin(value: Column) -> Column:
    return F.coalesce(F.rint(finite(value) * F.lit(1000.0)) / F.lit(1000.0), F.lit(0.0))


def measure_status(c: Column | str, money: bool, number: Column | None = None) -> Column:
    """Classify measure text as 'null', 'blank', 'unparseable' or 'parsed'; `number` is its read_number, if at hand."""
    raw = _col(c)
    number = read_number(raw) if number is None else number
    parsed = whole_money(number) if money else finite(number)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.trim(raw) == F.lit(""), F.lit("blank"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .otherwise(F.lit("parsed"))
    )


def normalize_measures(df):
    """Replace every measure column present in df by its normalised value.

    The texts are read in a projection of their own: the rounding refers to a
    number several times, and would match and cast its text as often.
    """
    present = [c for c in MEASURE_COLUMNS if c in df.columns]
    zero = F.lit(0).cast("long")
    rounded = {c: F.coalesce(whole_money(F.col(c)), zero) if c in MONEY_COLUMNS else _rounded_margin(F.col(c)) for c in present}
    return df.withColumns({c: read_number(c) for c in present}).withColumns(rounded)
