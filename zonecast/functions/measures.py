"""Error measures and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_INFINITY = float("inf")


def abs_error(actual: Column, pred: Column) -> Column:
    return F.abs(actual.cast("double") - pred)


def squared_error(actual: Column, pred: Column) -> Column:
    diff = actual.cast("double") - pred
    return diff * diff


def mae(abs_err: Column) -> Column:
    """Mean absolute error; nulls are skipped, as ``avg`` does."""
    return F.avg(abs_err)


def rmse(sq_err: Column) -> Column:
    """Root of the mean squared error; nulls are skipped."""
    return F.sqrt(F.avg(sq_err))


def relative_error(mae_col: Column, mean_actual: Column) -> Column:
    """MAE over the mean actual; +Infinity when the mean is 0 (0/0 included)."""
    return F.coalesce(F.try_divide(mae_col, mean_actual), F.lit(POSITIVE_INFINITY))


def fixed_decimals(col: Column, digits: int) -> Column:
    """Decimal text with exactly ``digits`` places and no thousands separator.

    Values that would print as zero are printed from +0.0 so that "-0.000"
    never appears.
    """
    tiny = 0.5 * 10 ** (-digits)
    cleaned = F.when(F.abs(col) < F.lit(tiny), F.lit(0.0)).otherwise(col)
    return F.format_string(f"%.{digits}f", cleaned)


def zone_label(zone_id: Column, borough: Column, zone_name: Column) -> Column:
    """``id — borough — name``; a missing part reads ``nan``."""
    sep = " — "
    return F.concat(
        zone_id.cast("string"),
        F.lit(sep),
        F.coalesce(borough, F.lit("nan")),
        F.lit(sep),
        F.coalesce(zone_name, F.lit("nan")),
    )
