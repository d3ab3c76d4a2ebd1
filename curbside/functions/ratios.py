"""Ratios rounded the way the analysis reports them.

Ratios are rounded to two decimals with exact halves going to the even
neighbour (1/8 gives 0.12, 5/8 gives 0.62). Scaling by 100 before rounding
keeps exact halves exact in binary, so ``rint`` rounds them correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` to two decimals, halves to even.

    NULL when either side is NULL or the denominator is 0.
    """
    scaled = F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))
    return F.when(_col(denominator) != 0, F.rint(scaled) / F.lit(100.0)).cast("double")


def ratio_columns(
    completed: str = "completed",
    cancelled: str = "cancelled",
    no_cars: str = "no_cars",
) -> dict[str, Column]:
    """Cancellation and no-car ratios from outcome counts.

    cancel_ratio = cancelled / (completed + cancelled); no_cars_ratio =
    no_cars / (completed + cancelled + no_cars). A NULL count makes the ratio
    NULL: a group that never saw an outcome has no ratio for it.
    """
    c, x, n = F.col(completed), F.col(cancelled), F.col(no_cars)
    return {
        "cancel_ratio": half_even_ratio(x, c + x),
        "no_cars_ratio": half_even_ratio(n, c + x + n),
    }
