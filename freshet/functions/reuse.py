"""Cache column expressions. Each step in building one is a JVM call, and micro-batches repeat thousands of them."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize ``build``, bypassing the cache when any argument is a ``Column``."""
    cached_build = lru_cache(maxsize=1024)(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        has_column_args = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (build if has_column_args else cached_build)(*args, **kwargs)

    return wrapper


named = reusable(F.col)
