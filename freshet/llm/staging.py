"""Stage intermediate tables in the shared folder for operators with corpus-sized shuffles."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from freshet.session import default_settings
from freshet.storage.workspace import materialize, compute_and_write

_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are unused once a step's table is written, but Spark would retain them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_LOW_MEMORY_CONF = {
    # Arrow batches for Python workers are allocated off-heap, in pooled buffers that stay at their peak size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder to survive executor loss, and clean up upstream shuffle files."""
    with default_settings(rows.sparkSession, _LOW_DISK_CONF | _LOW_MEMORY_CONF):
        return materialize(rows)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate ``operator`` to stage its result and then delete its intermediate staged tables."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        return compute_and_write(functools.partial(operator, *args, **kwargs), stage)

    return wrapper
