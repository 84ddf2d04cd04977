"""Scratch space on the cluster's shared storage, and size checks that decide when to use it."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from freshet.session import is_local
from freshet.storage.folders import Folder

LOG = logging.getLogger(__name__)

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def resolve_job_root(spark: SparkSession, root: str | None, job_name: str) -> str:
    """Return the root path for a job's tables: ``root`` if given, otherwise a new path under the shared folder."""
    if not root:
        root = f"{get_shared_folder(spark)}/freshet/{make_unique_name(job_name)}"
        LOG.info("no root was given; using %s", root)
    return root.rstrip("/")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch files that ``materialize`` wrote inside the block."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics. The files are kept until the enclosing ``scratch_scope`` or the process exits.
    """
    spark = rows.sparkSession
    scratch = Folder(spark, f"{get_shared_folder(spark)}/freshet").make_scratch()
    if scope := _active_scratch_scope.get():
        scope.callback(scratch.remove)
    rows.write.mode("append").parquet(scratch.path)
    return spark.read.schema(rows.schema).parquet(scratch.path)


def compute_and_write(
    compute: Callable[[], DataFrame],
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Pass the result of ``compute`` to ``write``, then delete the intermediate files that ``compute`` materialized."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(write, compute())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and ignores reductions from filters or grouping."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Every broadcast of table data in this library sits behind this check and has another path beyond it.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimate_size_bytes(rows) <= threshold


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to make repeated reads cheap. Small inputs are returned unchanged."""
    return rows if is_small(rows) else materialize(rows)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one partition so that grouping needs no shuffle. Large inputs are returned unchanged."""
    return rows.coalesce(1) if is_small(rows) else rows
