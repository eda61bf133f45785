"""Column expressions shared by the jobs: text rules, money rounding, UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# White space as the store's trimming rules understand it: tab to carriage return, next-line,
# and every Unicode space or line/paragraph separator.
SPACE_CLASS = r"[\t\n\x0B\f\r\x85\p{Z}]"
_EDGE_SPACE = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def trim_sql(expr: str) -> str:
    """The same trimming rule as a DuckDB SQL expression (for reference queries)."""
    return f"regexp_replace({expr}, '{_EDGE_SPACE}', '', 'g')"


def money(col: Column) -> Column:
    """Cast to the store's money type."""
    return col.cast(MONEY)


def money_sum(col: Column) -> Column:
    """Sum of money values as decimal(18,2); null when nothing is summed."""
    return F.sum(col).cast(MONEY)


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round half away from zero (SQL ROUND) to ``scale`` decimals."""
    return F.round(col, scale)


def round_half_even(col: Column, scale: int = 2) -> Column:
    """Round half to even (banker's rounding) to ``scale`` decimals."""
    return F.bround(col, scale)


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """Null when the text is null, empty or only white space; else the text unchanged."""
    return F.when(trim_space(col) != "", col)


def is_blank(col: Column) -> Column:
    return col.isNull() | (trim_space(col) == "")


def normalise_code(col: Column) -> Column:
    """How staff-typed codes are matched: trimmed and upper-cased."""
    return F.upper(trim_space(col))


def equals_ignoring_case(col: Column, value: str) -> Column:
    """Equality ignoring case and trailing spaces, like a case-insensitive SQL collation."""
    return F.lower(F.rtrim(col)) == F.lower(F.rtrim(F.lit(value)))


def contains_ignoring_case(col: Column, text: str) -> Column:
    """Literal substring test ignoring case; no wildcard characters."""
    return F.contains(F.lower(col), F.lower(F.lit(text)))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def mask_email(col: Column) -> Column:
    """First character lower-cased, three stars, then the domain after the last '@'."""
    return F.when(
        col.isNotNull(),
        F.concat(F.lower(F.substring(col, 1, 1)), F.lit("***@"), F.substring_index(col, "@", -1)),
    )


def cents(col: Column) -> Column:
    """Money as a whole number of cents (exact decimal with no fraction)."""
    return (col * 100).cast("decimal(38,0)")


def scaled_money(value: Column, numerator: Column, denominator: Column) -> Column:
    """value x numerator / denominator, rounded half away from zero to cents, computed
    exactly in whole cents (no intermediate rounding of the quotient)."""
    num = cents(value) * cents(numerator)
    den = cents(denominator)
    sign = F.signum(num) * F.signum(den)
    whole = (F.abs(num) * 2 + F.abs(den)).cast("decimal(38,0)") / (F.abs(den) * 2)
    return (F.floor(whole) * sign / 100).cast(MONEY)
