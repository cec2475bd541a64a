"""Column expressions (Column -> Column) shared by the mart's jobs."""

from martforge.functions.dates import (
    date_key,
    day_name,
    days_between,
    is_midnight,
    iso_week_year,
    last_of_year,
    month_name,
    quarter_label,
    sunday_week_of_year,
)
from martforge.functions.money import (
    discount_amount,
    gross_amount,
    net_amount,
    to_money,
    uplift_amount,
)
from martforge.functions.text import concat_skip_nulls, concat_strict, decode_code, tidy_code

__all__ = [
    "concat_skip_nulls",
    "concat_strict",
    "date_key",
    "day_name",
    "days_between",
    "decode_code",
    "discount_amount",
    "gross_amount",
    "is_midnight",
    "iso_week_year",
    "last_of_year",
    "month_name",
    "net_amount",
    "quarter_label",
    "sunday_week_of_year",
    "tidy_code",
    "to_money",
    "uplift_amount",
]
