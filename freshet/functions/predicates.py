"""Column predicates shared across jobs."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.functions.reuse import reusable

INSERT, UPDATE, DELETE = "I", "U", "D"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


@reusable
def present(*columns: Column | str) -> Column:
    """Return true if none of ``columns`` is null."""
    return all_of(F.isnotnull(column) for column in columns)


def is_true(condition: Column) -> Column:
    """Evaluate ``condition`` with null treated as false, as in a WHERE clause."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: Column | str) -> Column:
    """Return true for doubles that are neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


@reusable
def op_is(*ops: str) -> Column:
    """Return true for change log rows whose ``op`` exactly matches one of ``ops``."""
    return F.col("op").isin(*ops)
