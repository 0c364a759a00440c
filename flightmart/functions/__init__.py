"""Column expressions shared by the jobs. All are built-in Spark functions, so they run
inside whole-stage code generation with no Python on the executors."""

from flightmart.functions.columns import (
    age_years,
    booking_instant,
    date_of,
    decode_gender,
    duration_minutes,
    full_name,
    MONEY,
    money_sum,
    money_sum_or_zero,
    month_start,
    normalize_country,
    normalize_country_loose,
    normalize_flight_number,
    parse_batch_date,
    round_price,
    route_label,
    surrogate_key,
    time_of,
    to_zone,
    validate_batch,
    year_of,
)

__all__ = [
    "age_years",
    "booking_instant",
    "date_of",
    "decode_gender",
    "duration_minutes",
    "full_name",
    "MONEY",
    "money_sum",
    "money_sum_or_zero",
    "month_start",
    "normalize_country",
    "normalize_country_loose",
    "normalize_flight_number",
    "parse_batch_date",
    "round_price",
    "route_label",
    "surrogate_key",
    "time_of",
    "to_zone",
    "validate_batch",
    "year_of",
]
