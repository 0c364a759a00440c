"""Scalar column functions of the pipeline.

NULL in gives NULL out, except for ``decode_gender``, which maps everything unknown to
'Other'. Arguments accept a column name or a Column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country abbreviations expanded by the silver dimensions (exact, case-sensitive match).
COUNTRY_ABBREVIATIONS = {
    "USA": "United States",
    "UK": "United Kingdom",
    "UAE": "United Arab Emirates",
}

# Text patterns of the booking instant: ISO-8601 with milliseconds and an offset (Z or
# ±hh:mm), or zoneless date-time text that is read as UTC.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
ZONELESS_UTC = "yyyy-MM-dd HH:mm:ssXXX"

ROUTE_SEPARATOR = " → "


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def validate_batch(batch: str) -> _dt.date:
    """Check a batch stamp is a real ``yyyyMMdd`` date before any job reads or writes."""
    if not isinstance(batch, str) or len(batch) != 8 or not batch.isdigit():
        raise ValueError(f"batch must be yyyyMMdd text, got {batch!r}")
    try:
        return _dt.datetime.strptime(batch, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"batch is not a valid date: {batch!r}") from exc


def surrogate_key(c) -> Column:
    """Unsigned CRC-32 of the value's decimal text, as a bigint."""
    return F.crc32(_c(c).cast("string"))


def normalize_country(c) -> Column:
    """Expand the exact abbreviations USA, UK and UAE; any other text passes unchanged."""
    c = _c(c)
    expr = None
    for short, full in COUNTRY_ABBREVIATIONS.items():
        expr = (F.when(c == short, F.lit(full)) if expr is None
                else expr.when(c == short, F.lit(full)))
    return expr.otherwise(c)


def normalize_country_loose(c) -> Column:
    """Trim, then expand the abbreviations compared without case; NULL stays NULL."""
    trimmed = F.trim(_c(c))
    lowered = F.lower(trimmed)
    expr = None
    for short, full in COUNTRY_ABBREVIATIONS.items():
        cond = lowered == short.lower()
        expr = F.when(cond, F.lit(full)) if expr is None else expr.when(cond, F.lit(full))
    return expr.otherwise(trimmed)


def decode_gender(c) -> Column:
    """Exactly 'M' → Male, exactly 'F' → Female, anything else (NULL included) → Other."""
    c = _c(c)
    return (F.when(c == "M", F.lit("Male"))
            .when(c == "F", F.lit("Female"))
            .otherwise(F.lit("Other")))


def full_name(first, last) -> Column:
    """First and last name joined by one space, untouched; NULL if either is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def route_label(origin_code, destination_code) -> Column:
    """Directed route text 'AAA → BBB'; NULL if either code is NULL."""
    return F.concat(_c(origin_code), F.lit(ROUTE_SEPARATOR), _c(destination_code))


def booking_instant(c) -> Column:
    """Parse booking text to a timestamp: ISO-8601 with offset, or zoneless text as UTC.

    Empty, malformed or impossible text gives NULL instead of failing the job.
    """
    text = _c(c)
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(ISO_WITH_OFFSET)),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(ZONELESS_UTC)),
    )


def date_of(c) -> Column:
    """The (UTC) calendar date of an instant."""
    return _c(c).cast("date")


def year_of(c) -> Column:
    """The calendar year of a date or instant."""
    return F.year(_c(c))


def to_zone(c, tz: str = "UTC") -> Column:
    """Shift a UTC instant to wall-clock time in ``tz`` (UTC leaves it unchanged)."""
    return F.from_utc_timestamp(_c(c), tz)


def time_of(c) -> Column:
    """24-hour time of day as HH:mm:ss text (session time zone, pinned to UTC)."""
    return F.date_format(_c(c), "HH:mm:ss")


def duration_minutes(start, end) -> Column:
    """Whole minutes between two instants, halves rounded away from zero; may be negative."""
    seconds = F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))
    magnitude = F.floor((F.abs(seconds) + F.lit(30)) / F.lit(60))
    return F.when(seconds >= 0, magnitude).otherwise(-magnitude).cast("bigint")


def age_years(dob, as_of) -> Column:
    """Days from dob to as_of divided by 365.25, floored; negative for a future dob."""
    if isinstance(as_of, Column):
        as_of_col = as_of
    elif isinstance(as_of, str):
        as_of_col = F.to_date(F.lit(as_of))
    else:
        as_of_col = F.lit(as_of)
    return F.floor(F.datediff(as_of_col, _c(dob)) / F.lit(365.25)).cast("bigint")


def round_price(c, precision: int = 12) -> Column:
    """Round half up to 2 decimals, reading a double as its shortest decimal text."""
    return F.round(_c(c), 2).cast(f"decimal({precision},2)")


# Type of money totals: sums of decimal(12,2) prices.
MONEY = "decimal(22,2)"


def money_sum(c) -> Column:
    """Sum of prices as a money total; NULL when every price is NULL."""
    return F.sum(_c(c)).cast(MONEY)


def money_sum_or_zero(c) -> Column:
    """Sum of prices as a money total; 0.00 when every price is NULL."""
    return F.coalesce(F.sum(_c(c)), F.lit(0)).cast(MONEY)


def parse_batch_date(c) -> Column:
    """Read a ``yyyyMMdd`` batch stamp as a date."""
    return F.to_date(_c(c), "yyyyMMdd")


def month_start(c) -> Column:
    """First day of the (UTC) month of a date or timestamp."""
    return F.trunc(_c(c).cast("date"), "month")


def normalize_flight_number(c) -> Column:
    """Trim, drop inner white space and upper-case: 'ab 123' equals 'AB123'."""
    return F.upper(F.regexp_replace(_c(c), r"\s+", ""))
