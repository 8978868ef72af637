"""Scalar value rules: money, digit strings, zip gaps and UTC time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeguard.schemas import MONEY

# Wire format of purchase times: yyyyMMdd HHmmss, always UTC.
WIRE_TIME_PATTERN = r"^[0-9]{8} [0-9]{6}\z"
# A plain decimal number written as text: optional minus, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# Digits with optional surrounding white space (a zip code "trimmed").
TRIMMED_DIGITS_PATTERN = r"^\s*[0-9]+\s*\z"


def to_cents_money(text: Column) -> Column:
    """Exact decimal text to DECIMAL(18,2), rounded half up to cents; null if not numeric."""
    # The third decimal alone decides the rounding, so longer fractions are cut there, not rounded twice.
    short = F.when(F.length(text) > 18, F.regexp_replace(text, r"(\.[0-9]{3})[0-9]+\z", "$1")).otherwise(text)
    wide = short.try_cast("decimal(38,18)")
    return F.round(wide, 2).try_cast(MONEY)


def trimmed_digits(text: Column) -> Column:
    """True when the text, trimmed of white space, is all ASCII digits."""
    return F.coalesce(text.rlike(TRIMMED_DIGITS_PATTERN), F.lit(False))


def zip_number(text: Column) -> Column:
    """A zip code read as an integer after trimming; null unless all digits."""
    return F.when(trimmed_digits(text), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("bigint"))


def zip_gap(home_zip: Column, store_zip: Column) -> Column:
    """Absolute numeric difference of two zip codes (not a distance); null if either is not numeric."""
    return F.abs(zip_number(home_zip) - zip_number(store_zip))


def parse_wire_time(text: Column) -> Column:
    """yyyyMMdd HHmmss text read as a UTC instant; null unless it names a real time."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMdd HHmmssX"))
    return F.when(F.coalesce(text.rlike(WIRE_TIME_PATTERN), F.lit(False)), parsed)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def wire_time(ts: Column) -> Column:
    """Format an instant as yyyyMMdd HHmmss in UTC, independent of the session time zone."""
    secs = F.unix_seconds(ts)
    day = F.floor(secs / F.lit(86400))
    sod = secs - day * F.lit(86400)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyyMMdd")
    return F.concat(
        date_text, F.lit(" "),
        F.lpad(F.floor(sod / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor((sod % 3600) / 60).cast("string"), 2, "0"),
        F.lpad((sod % 60).cast("string"), 2, "0"),
    )


def cents(money: Column) -> Column:
    """Money as a whole number of cents, for exact integer arithmetic."""
    return (money * F.lit(100)).cast("bigint")


def money_from_cents(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
