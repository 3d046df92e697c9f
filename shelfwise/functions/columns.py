"""Column expressions used throughout the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End date that marks a stock interval as still open.
OPEN_END_SENTINEL = "9999-12-31"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c) -> Column:
    """Identifier trimmed of surrounding blanks; blank or NULL becomes NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def nonblank(c) -> Column:
    """Alias of :func:`clean_id` for free-text attributes."""
    return clean_id(c)


def date_key(c) -> Column:
    """yyyymmdd integer key of a date (NULL stays NULL)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(c) -> Column:
    """ISO day of week: Monday 1 … Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def is_weekend(c) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(c)) >= 5


def to_double(c) -> Column:
    return _col(c).cast("double")


def ratio_or_zero(numerator, denominator) -> Column:
    """numerator / denominator in double; 0 when the denominator is 0 or NULL."""
    den = to_double(denominator)
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(to_double(numerator) / den)


def ratio_or_null(numerator, denominator) -> Column:
    """numerator / denominator in double; NULL when the denominator is 0 or NULL."""
    den = to_double(denominator)
    return F.when(den != 0, to_double(numerator) / den)


def zero_if_null(c, data_type: str | None = None) -> Column:
    """``coalesce(c, 0)``, cast to ``data_type`` when given."""
    out = F.coalesce(_col(c), F.lit(0))
    return out.cast(data_type) if data_type else out
