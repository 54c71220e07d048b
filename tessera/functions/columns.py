"""Column expressions shared by the models and reports.

Each helper returns a Spark ``Column`` so that it stays inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "SENTINEL_TS",
    "col_of",
    "trim_spaces",
    "trim_white",
    "norm_code",
    "to_local",
    "date_key",
    "utc_month",
    "utc_day",
    "hash_key",
    "default_ts",
    "read_number",
    "is_strict_number",
    "fiscal_year_label",
    "vendor_discount",
    "vat_gross_up",
    "seconds_between",
]

# Null change timestamps are replaced by this value, never shifted.
SENTINEL_TS = "1900-01-01 00:00:00"

# Leading or trailing white space: ASCII white space and the no-break spaces.
_WHITE = r"[\s\u00A0\u2007\u202F\uFEFF]"

# A decimal or scientific number, optionally signed, with optional white space
# around it. Text of any other shape is not a number.
_NUMBER = r"^" + _WHITE + r"*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + _WHITE + r"*$"

# The strict form used by validation rules: optional minus, digits, optional
# fraction, after removing U+0020 spaces only.
_STRICT_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def trim_white(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(col_of(c), f"^{_WHITE}+|{_WHITE}+$", "")


def norm_code(c: Column | str) -> Column:
    """A code trimmed of U+0020 spaces and upper-cased (currency, etc.)."""
    return F.upper(F.trim(col_of(c)))


def to_local(c: Column | str, zone: str) -> Column:
    """Shift a UTC instant to the wall-clock time of ``zone``, DST included."""
    return F.from_utc_timestamp(col_of(c), zone)


def date_key(c: Column | str) -> Column:
    """Integer yyyyMMdd of the (UTC) timestamp, computed arithmetically (no string formatting)."""
    d = F.to_date(col_of(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_month(c: Column | str) -> Column:
    """Month text ``yyyy-MM`` of the (UTC) timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def utc_day(c: Column | str) -> Column:
    return F.to_date(col_of(c))


def hash_key(c: Column | str) -> Column:
    """64-bit xxHash (seed 42) of the value; the input type matters, null gives 42."""
    return F.xxhash64(col_of(c))


def default_ts(c: Column | str) -> Column:
    """Replace a null timestamp by 1900-01-01 00:00:00."""
    return F.coalesce(col_of(c), F.lit(SENTINEL_TS).cast("timestamp"))


def read_number(c: Column | str) -> Column:
    """Text read as a double; surrounding white space ignored, other text null."""
    c = col_of(c)
    return F.when(c.rlike(_NUMBER), trim_white(c).try_cast("double"))


def is_strict_number(c: Column | str) -> Column:
    """True when the text, trimmed of U+0020 spaces, is ``-?digits(.digits)?``."""
    return F.coalesce(F.trim(col_of(c)).rlike(_STRICT_NUMBER), F.lit(False))


def fiscal_year_label(c: Column | str) -> Column:
    """``FY`` followed by the year; null stays null."""
    return F.concat(F.lit("FY"), col_of(c).cast("string"))


def vendor_discount(country: Column | str) -> Column:
    """Country discount of a vendor: exact trimmed ``US`` 0.01, ``UK`` 0.006, else 0."""
    trimmed = F.trim(col_of(country))
    return (
        F.when(trimmed == "US", F.lit(0.01))
        .when(trimmed == "UK", F.lit(0.006))
        .otherwise(F.lit(0.0))
    )


def vat_gross_up(net: Column, rate: Column) -> Column:
    """Net plus VAT at ``rate``, rounded half-up to 4 decimals; null if either is null."""
    return F.round(net + net * rate, 4)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)
