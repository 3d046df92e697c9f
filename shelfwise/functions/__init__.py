"""Column expressions shared by the jobs (cleaning, keys, safe ratios)."""

from shelfwise.functions.columns import (
    clean_id, date_key, is_weekend, iso_day_of_week, ratio_or_null, ratio_or_zero,
    nonblank, to_double,
)
