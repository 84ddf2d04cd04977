"""Exact decimal aggregates for monetary and energy values, and sort keys for ranking totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.functions.reuse import reusable
from freshet.schemas import AVERAGE_TYPE, TOTAL_TYPE


@reusable
def total(value: Column | str) -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return F.sum(value).cast(TOTAL_TYPE)


@reusable
def rounded_mean(value: Column | str) -> Column:
    """Return the mean of scale-2 decimals, rounded once, half away from zero.

    ``avg`` already rounds to six decimal places, and double rounding can be off by a cent in large groups.
    Truncating the quotient to three places preserves the digit that determines the rounding direction.
    """
    thousandths = F.call_function(
        "div", F.sum(value) * 1000, F.greatest(F.count(value), F.lit(1))
    )
    return F.round(thousandths.cast("decimal(19,0)") / 1000, 2).cast(AVERAGE_TYPE)


def descending_sort_keys(amount: str, tiebreaker: str) -> list[Column]:
    """Return keys that, sorted ascending, order by ``amount`` descending (nulls last), then by ``tiebreaker``."""
    return [F.isnull(amount), F.negative(amount), F.col(tiebreaker)]


@reusable
def leader(candidate: str, amount: str) -> Column:
    """Aggregate to the ``struct(candidate, amount)`` of the top non-null candidate by ``descending_sort_keys``."""
    sort_key = F.when(
        F.isnotnull(candidate), F.struct(*descending_sort_keys(amount, candidate))
    )
    return F.min_by(F.struct(candidate, amount), sort_key)
